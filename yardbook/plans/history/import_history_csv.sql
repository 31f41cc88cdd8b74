WITH cut AS (
    SELECT line_no, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS f
    FROM combined_lines
    WHERE line_text <> '' AND line_text NOT LIKE 'Saleyard,Report Date,%'),
typed AS (
    SELECT *, trim(f[2], ${white_space}) AS day, list_transform(f[6:14], lambda text: if(
        regexp_full_match(text, '[[:space:]]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
            AND isfinite(try_cast(text AS DOUBLE)),
        try_cast(text AS DOUBLE), NULL)) AS n
    FROM cut
    WHERE len(f) = 14)
SELECT line_no, f[1] AS saleyard,
       if(regexp_full_match(day, '\d\d?/\d\d?/\d{4}'), try_strptime(day, '%d/%m/%Y')::DATE, NULL)
           AS report_date,
       f[3] AS category, f[4] AS weight_range, f[5] AS sale_prefix,
       n[1] AS head_count, n[2] AS head_change,
       n[3] AS min_lwt_ckg, n[4] AS max_lwt_ckg, n[5] AS avg_lwt_ckg, n[6] AS avg_lwt_change,
       n[7] AS min_price_head, n[8] AS max_price_head, n[9] AS avg_price_head
FROM typed
