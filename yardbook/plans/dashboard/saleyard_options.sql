WITH recent AS (
    SELECT DISTINCT saleyard FROM ${clean_lots} WHERE report_date > DATE '2025-04-16' - 7),
preferred AS (
    SELECT saleyard, min(rank) AS default_rank
    FROM ${user_favourites} WHERE user_name = 'head_office' GROUP BY saleyard)
SELECT saleyard, row_number() OVER (ORDER BY saleyard)::INT AS position,
       recent.saleyard IS NOT NULL AS has_data, default_rank
FROM recent FULL JOIN preferred USING (saleyard)
