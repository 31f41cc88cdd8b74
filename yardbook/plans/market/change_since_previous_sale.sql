SELECT *, lag(report_date) OVER sales AS previous_date,
       heads - lag(heads) OVER sales AS head_difference,
       price_ckg / lag(price_ckg) OVER sales AS price_ratio
FROM (SELECT saleyard, category, weight_range, sale_prefix, report_date, sum(head_count) AS heads,
             sum(head_count * avg_lwt_ckg) / sum(head_count) AS price_ckg
      FROM ${priced_lots} GROUP BY ALL)
WINDOW sales AS (PARTITION BY saleyard, category, weight_range, sale_prefix ORDER BY report_date)
