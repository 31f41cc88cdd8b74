SELECT user_name, generate_subscripts(saleyards, 1)::INT AS rank, unnest(saleyards) AS saleyard
FROM ${favourite_lists}
