SELECT saleyard, report_date, min(seq) AS seq, row_number() OVER (ORDER BY min(seq)) AS position,
       count(*) AS entries
FROM ${ledger_entries}
WHERE named
GROUP BY saleyard, report_date
