SELECT week, category, weight_range, sum(h) AS heads, sum(h_kg) / sum(h) AS avg_liveweight_kg,
       sum(h_per_kg) / sum(h) AS avg_price_per_kg, sum(h_per_head) / sum(h) AS avg_price_per_head
FROM ${weighted_lots}
WHERE report_date >= DATE '2024-01-01'
GROUP BY ALL
HAVING sum(h) <> 0
