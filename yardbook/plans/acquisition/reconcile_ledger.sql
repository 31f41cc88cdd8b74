WITH sightings AS (
    SELECT trim(replace(saleyard, '_', ' '), ${white_space}) AS saleyard, report_date, place
    FROM (SELECT saleyard, report_date, 'ledger' AS place FROM ${ledger_entries}
          UNION SELECT saleyard, report_date, 'files' FROM ${accepted_files}
          UNION SELECT saleyard, report_date, 'history' FROM lots))
SELECT saleyard, report_date, bool_or(place = 'ledger') AS in_ledger,
       bool_or(place = 'files') AS in_files, bool_or(place = 'history') AS in_history,
       if(in_history, if(in_ledger, 'stored', 'unlogged'), if(in_files, 'waiting', 'lost'))
           AS status
FROM sightings
WHERE saleyard <> '' AND report_date IS NOT NULL
GROUP BY saleyard, report_date
