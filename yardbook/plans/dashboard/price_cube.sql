SELECT saleyard, category, weight_range, sale_prefix, count(*) AS lot_count, sum(h) AS heads,
       coalesce(sum(h_kg) / nullif(sum(h), 0), 0) AS avg_liveweight_kg,
       coalesce(sum(h_per_kg) / nullif(sum(h), 0), 0) AS avg_price_per_kg,
       coalesce(sum(h_per_head) / nullif(sum(h), 0), 0) AS avg_price_per_head
FROM ${weighted_lots}
WHERE report_date > DATE '2025-04-16' - 180
GROUP BY CUBE (saleyard, category, weight_range, sale_prefix)
HAVING count(*) > 0
