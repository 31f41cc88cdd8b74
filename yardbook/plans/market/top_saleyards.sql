SELECT category, weight_range,
       row_number() OVER (PARTITION BY category, weight_range
                          ORDER BY round(price_ckg, 8) DESC, saleyard)::INT AS rank,
       saleyard, heads, price_ckg
FROM (SELECT category, weight_range, saleyard, sum(head_count) AS heads,
             sum(head_count * avg_lwt_ckg) / sum(head_count) AS price_ckg
      FROM ${priced_lots} WHERE report_date > DATE '2025-04-16' - 30 GROUP BY ALL)
QUALIFY rank <= 5
