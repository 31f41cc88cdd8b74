SELECT date_trunc('week', report_date)::DATE AS week,
       coalesce(trim(saleyard, ${white_space}), 'nan') AS saleyard,
       coalesce(trim(weight_range, ${white_space}), 'nan') AS weight_range,
       count(*) FILTER (merged) AS lot_count,
       coalesce(sum(head_count) FILTER (merged), 0) AS heads,
       coalesce(sum(head_count * avg_price_head) FILTER (merged), 0) AS dollars,
       CASE count(*) FILTER (NOT merged) WHEN 0 THEN 'inserted' WHEN lot_count THEN 'unchanged'
            ELSE 'updated' END AS action
FROM (SELECT *, true AS merged FROM ${ingest_reports} UNION SELECT *, false FROM ${finite_lots})
WHERE report_date IS NOT NULL
GROUP BY 1, 2, 3
