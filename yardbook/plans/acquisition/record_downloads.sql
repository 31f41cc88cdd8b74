SELECT seq, saleyard, raw_date, false AS is_new FROM download_ledger
UNION ALL
SELECT (SELECT coalesce(max(seq), 0) FROM download_ledger)
           + row_number() OVER (ORDER BY min(attempt_id)),
       saleyard, strftime(report_date, '%d/%m/%Y'), true
FROM ${attempt_entries} ANTI JOIN ${ledger_entries} USING (saleyard, report_date)
WHERE named AND outcome = 'saved'
GROUP BY saleyard, report_date
