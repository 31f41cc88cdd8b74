SELECT pos, saleyard, raw_date, report_date,
       CASE WHEN NOT filled THEN 'empty'
            WHEN pos > min(pos) OVER (PARTITION BY saleyard, raw_date) THEN 'repeat'
            WHEN first(raw_date) OVER so_far = '(Blank)' THEN 'blank_saleyard'
            WHEN min(report_date) OVER so_far <= DATE '2024-01-01' THEN 'cutoff'
            WHEN report_date IS NULL THEN 'unreadable'
            ELSE 'listed' END AS verdict
FROM (SELECT *, (saleyard <> '' AND raw_date <> '') IS TRUE AS filled FROM ${catalog_entries})
WINDOW so_far AS (PARTITION BY saleyard, filled ORDER BY pos)
