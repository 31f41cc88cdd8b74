WITH seen AS (FROM ${request_lots} WHERE in_window)
SELECT request_id, facet, value,
       row_number() OVER (PARTITION BY request_id, facet ORDER BY value)::INT AS position,
       count(*) AS lot_count
FROM (SELECT request_id, 'category' AS facet, category AS value FROM seen
      UNION ALL
      SELECT request_id, 'weight_range', weight_range FROM seen WHERE in_categories
      UNION ALL
      SELECT request_id, 'sale_prefix', sale_prefix FROM seen WHERE in_categories AND in_bands)
GROUP BY request_id, facet, value
