SELECT saleyard, week, weight_range,
       unnest(['avg_liveweight_kg', 'avg_price_per_kg', 'avg_price_per_head']) AS metric,
       unnest([sum(h_kg) / sum(h), sum(h_per_kg) / sum(h), sum(h_per_head) / sum(h)]) AS value
FROM ${weighted_lots}
WHERE report_date >= DATE '2024-01-01'
  AND saleyard IN (SELECT saleyard FROM ${user_favourites} WHERE user_name = 'head_office')
GROUP BY saleyard, week, weight_range
HAVING sum(h) <> 0
