WITH tables AS (
    SELECT delivery_id, count(*) FILTER (in_table AND len(fields) >= len(headings)) AS n
    FROM ${report_lines} GROUP BY delivery_id)
SELECT delivery_id, file_name,
       coalesce(fault, CASE WHEN n IS NULL THEN 'no_header' WHEN n = 0 THEN 'no_rows'
                            ELSE 'accepted' END) AS status,
       saleyard, report_date, coalesce(n, 0) AS row_count
FROM ${named_files} LEFT JOIN tables USING (delivery_id)
