WITH csv AS (SELECT * EXCLUDE (line_no) FROM ${import_history_csv}),
history AS ${finite_lots},
placed AS (
    SELECT *, 'both' AS place FROM (FROM csv INTERSECT FROM history)
    UNION ALL SELECT *, 'csv' FROM (FROM csv EXCEPT FROM history)
    UNION ALL SELECT *, 'history' FROM (FROM history EXCEPT FROM csv))
SELECT saleyard, report_date, count(*) FILTER (place = 'both') AS in_both,
       count(*) FILTER (place = 'csv') AS only_csv,
       count(*) FILTER (place = 'history') AS only_history,
       CASE count(*) WHEN only_csv THEN 'csv_only' WHEN only_history THEN 'history_only'
            WHEN in_both THEN 'same' ELSE 'different' END AS status
FROM placed
WHERE saleyard IS NOT NULL AND report_date IS NOT NULL
GROUP BY saleyard, report_date
