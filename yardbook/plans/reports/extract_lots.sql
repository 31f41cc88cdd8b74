WITH typed AS (
    SELECT *, list_transform([head_count, head_change, min_lwt_ckg, max_lwt_ckg, avg_lwt_ckg,
        avg_lwt_change, min_price_head, max_price_head, avg_price_head], lambda text: if(
        regexp_full_match(text, '[[:space:]]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
            AND isfinite(try_cast(text AS DOUBLE)),
        try_cast(text AS DOUBLE), NULL)) AS n
    FROM ${lot_fields})
SELECT delivery_id, line_no, saleyard, report_date, nullif(category, '') AS category,
       nullif(weight_range, '') AS weight_range, nullif(sale_prefix, '') AS sale_prefix,
       n[1] AS head_count, n[2] AS head_change,
       n[3] AS min_lwt_ckg, n[4] AS max_lwt_ckg, n[5] AS avg_lwt_ckg, n[6] AS avg_lwt_change,
       n[7] AS min_price_head, n[8] AS max_price_head, n[9] AS avg_price_head
FROM typed JOIN ${named_files} USING (delivery_id)
