WITH recent AS (SELECT * FROM ${clean_lots} WHERE report_date > DATE '2025-04-16' - 30),
at_yards AS (FROM recent WHERE saleyard IN ('Marrowick Central', 'Tolvenna', 'Ondarrick')),
in_categories AS (FROM at_yards WHERE category IN ('Steer', 'Cow')),
in_bands AS (FROM in_categories WHERE weight_range IN ('330-400', '400-520'))
SELECT *, row_number() OVER (PARTITION BY facet ORDER BY value)::INT AS position
FROM (SELECT 'saleyard' AS facet, saleyard AS value FROM recent
      UNION SELECT 'category', category FROM at_yards
      UNION SELECT 'weight_range', weight_range FROM in_categories
      UNION SELECT 'sale_prefix', sale_prefix FROM in_bands)
