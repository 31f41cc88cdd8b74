-- Each request with every lot at its saleyards, and which of its other tests the lot passes.
WITH weighted AS ${weighted_lots},
yards AS (
    SELECT r.*, saleyard
    FROM dashboard_requests r
    JOIN (SELECT DISTINCT saleyard FROM weighted)
      ON if(focus_saleyard IS NOT NULL, saleyard = focus_saleyard,
            coalesce(len(saleyards), 0) = 0 OR list_contains(saleyards, saleyard)))
SELECT request_id, metrics, l.*,
       report_date > make_timestamp(epoch_us(requested_at))::DATE - window_days AS in_window,
       coalesce(len(categories), 0) = 0 OR list_contains(categories, category) AS in_categories,
       coalesce(len(weight_ranges), 0) = 0 OR list_contains(weight_ranges, weight_range)
           AS in_bands,
       coalesce(len(sale_prefixes), 0) = 0 OR list_contains(sale_prefixes, sale_prefix)
           AS in_prefixes
FROM yards JOIN weighted l USING (saleyard)
