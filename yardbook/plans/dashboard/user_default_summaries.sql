SELECT user_name, band AS weight_range, is_total,
       coalesce(sum(h_kg) / nullif(sum(h), 0), 0) AS avg_liveweight_kg,
       coalesce(sum(h_per_kg) / nullif(sum(h), 0), 0) AS avg_price_per_kg,
       coalesce(sum(h_per_head) / nullif(sum(h), 0), 0) AS avg_price_per_head
FROM ${favourite_lists} u
JOIN ${banded_lots} l ON len(u.saleyards) = 0 OR list_contains(u.saleyards, l.saleyard)
WHERE report_date > DATE '2025-04-16' - 7
GROUP BY user_name, band, is_total
