SELECT saleyard, window_days, band AS weight_range, is_total, sum(h) AS heads,
       coalesce(sum(h_kg) / nullif(sum(h), 0), 0) AS avg_liveweight_kg,
       coalesce(sum(h_per_kg) / nullif(sum(h), 0), 0) AS avg_price_per_kg,
       coalesce(sum(h_per_head) / nullif(sum(h), 0), 0) AS avg_price_per_head
FROM ${banded_lots}
JOIN (VALUES (7), (30), (60), (90), (180)) windows(window_days)
  ON report_date > DATE '2025-04-16' - window_days
GROUP BY saleyard, window_days, band, is_total
