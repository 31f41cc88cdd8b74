WITH weekly AS (
    SELECT category, weight_range, week, sum(head_count) AS heads,
           sum(head_count * avg_lwt_ckg) / sum(head_count) AS price_ckg
    FROM ${priced_lots} GROUP BY ALL)
SELECT w.*, w.price_ckg / a.price_ckg AS week_ratio, w.price_ckg / b.price_ckg AS year_ratio
FROM weekly w
LEFT JOIN weekly a
  ON a.category = w.category AND a.weight_range = w.weight_range AND a.week = w.week - 7
LEFT JOIN weekly b
  ON b.category = w.category AND b.weight_range = w.weight_range AND b.week = w.week - 364
