WITH paired AS (
    SELECT delivery_id, unnest([
        ('head_count', raw.head_count, typed.head_count),
        ('head_change', raw.head_change, typed.head_change),
        ('min_lwt_ckg', raw.min_lwt_ckg, typed.min_lwt_ckg),
        ('max_lwt_ckg', raw.max_lwt_ckg, typed.max_lwt_ckg),
        ('avg_lwt_ckg', raw.avg_lwt_ckg, typed.avg_lwt_ckg),
        ('avg_lwt_change', raw.avg_lwt_change, typed.avg_lwt_change),
        ('min_price_head', raw.min_price_head, typed.min_price_head),
        ('max_price_head', raw.max_price_head, typed.max_price_head),
        ('avg_price_head', raw.avg_price_head, typed.avg_price_head)]) AS field
    FROM ${lot_fields} raw JOIN ${extract_lots} typed USING (delivery_id, line_no))
SELECT field[1] AS measure, field[2] AS raw_text,
       count(*) AS fields, count(DISTINCT delivery_id) AS deliveries
FROM paired
WHERE field[2] <> '' AND field[3] IS NULL
GROUP BY ALL
