SELECT request_id, week, weight_range, metric, value
FROM (
    SELECT request_id, week, weight_range,
           unnest(['avg_liveweight_kg', 'avg_price_per_kg', 'avg_price_per_head']) AS metric,
           unnest([sum(h_kg) / sum(h), sum(h_per_kg) / sum(h), sum(h_per_head) / sum(h)]) AS value
    FROM ${request_lots}
    WHERE report_date >= DATE '2024-01-01' AND in_categories AND in_bands AND in_prefixes
    GROUP BY request_id, week, weight_range
    HAVING sum(h) <> 0)
JOIN dashboard_requests USING (request_id)
WHERE list_contains(metrics, metric)
