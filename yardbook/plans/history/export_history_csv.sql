SELECT * REPLACE (nullif(saleyard, '') AS saleyard, nullif(category, '') AS category,
                  nullif(weight_range, '') AS weight_range, nullif(sale_prefix, '') AS sale_prefix)
FROM ${finite_lots}
