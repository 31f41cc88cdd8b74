WITH versions AS (
    SELECT delivery_id, f.saleyard, f.report_date, age,
           list(DISTINCT (category, weight_range, sale_prefix, head_count, head_change, min_lwt_ckg,
                          max_lwt_ckg, avg_lwt_ckg, avg_lwt_change, min_price_head, max_price_head,
                          avg_price_head)) AS lines
    FROM ${extract_lots} JOIN ${accepted_files} f USING (delivery_id)
    GROUP BY ALL)
SELECT newer.delivery_id, older.delivery_id AS previous_delivery_id, saleyard, report_date,
       len(newer.lines) - len(list_intersect(newer.lines, older.lines)) AS rows_added,
       len(older.lines) - len(list_intersect(newer.lines, older.lines)) AS rows_removed,
       len(list_intersect(newer.lines, older.lines)) AS rows_kept
FROM versions newer JOIN versions older USING (saleyard, report_date)
WHERE older.age = newer.age + 1
