-- Lots with finite measures and stripped labels, missing labels reading 'nan'.
SELECT * REPLACE (
    coalesce(trim(saleyard, ${white_space}), 'nan') AS saleyard,
    coalesce(trim(category, ${white_space}), 'nan') AS category,
    coalesce(trim(weight_range, ${white_space}), 'nan') AS weight_range,
    coalesce(trim(sale_prefix, ${white_space}), 'nan') AS sale_prefix)
FROM ${finite_lots}
