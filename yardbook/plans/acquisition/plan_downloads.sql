SELECT saleyard, report_date, min(pos) AS pos,
       replace(saleyard, ' ', '_') || strftime(report_date, '_%d-%m-%Y.csv') AS file_name
FROM ${screen_catalog} ANTI JOIN ${ledger_entries} USING (saleyard, report_date)
WHERE verdict = 'listed'
GROUP BY saleyard, report_date
