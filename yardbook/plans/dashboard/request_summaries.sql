SELECT request_id, coalesce(weight_range, 'Grand Total') AS weight_range,
       grouping(weight_range) = 1 AS is_total,
       coalesce(sum(h_kg) / nullif(sum(h), 0), 0) AS avg_liveweight_kg,
       coalesce(sum(h_per_kg) / nullif(sum(h), 0), 0) AS avg_price_per_kg,
       coalesce(sum(h_per_head) / nullif(sum(h), 0), 0) AS avg_price_per_head
FROM ${request_lots}
WHERE in_window AND in_categories AND in_bands AND in_prefixes
GROUP BY request_id, ROLLUP (weight_range)
