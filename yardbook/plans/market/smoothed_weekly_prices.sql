SELECT *, list_reduce(list(price_ckg) OVER (PARTITION BY saleyard, weight_range ORDER BY week),
                      lambda smoothed, price: 0.3 * price + 0.7 * smoothed) AS smoothed_ckg
FROM (SELECT saleyard, weight_range, week,
             sum(head_count * avg_lwt_ckg) / sum(head_count) AS price_ckg
      FROM ${priced_lots} GROUP BY ALL)
