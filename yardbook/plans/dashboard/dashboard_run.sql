WITH preferred AS (SELECT saleyard FROM ${user_favourites} WHERE user_name = 'head_office')
SELECT row_number() OVER (ORDER BY is_total, band)::INT AS position, band AS weight_range, is_total,
       coalesce(sum(h_kg) / nullif(sum(h), 0), 0) AS avg_liveweight_kg,
       coalesce(sum(h_per_kg) / nullif(sum(h), 0), 0) AS avg_price_per_kg,
       coalesce(sum(h_per_head) / nullif(sum(h), 0), 0) AS avg_price_per_head
FROM ${banded_lots}
WHERE report_date > DATE '2025-04-16' - 7
  AND (saleyard IN (FROM preferred) OR NOT EXISTS (FROM preferred))
GROUP BY band, is_total
