SELECT weight_range, sum(h) AS heads, metric,
       coalesce(sum(h) FILTER (weighted = 0), 0) AS unpriced_heads,
       coalesce(sum(weighted) / nullif(sum(h), 0), 0) AS published,
       sum(weighted) / nullif(sum(h) FILTER (weighted <> 0), 0) AS priced_only
FROM (SELECT weight_range, h,
             unnest(['avg_liveweight_kg', 'avg_price_per_kg', 'avg_price_per_head']) AS metric,
             unnest([h_kg, h_per_kg, h_per_head]) AS weighted
      FROM ${weighted_lots}
      WHERE report_date > DATE '2025-04-16' - 180)
GROUP BY weight_range, metric
