WITH items AS (
    SELECT category, saleyard, weight_range, week, sum(head_count) AS heads,
           sum(head_count * avg_lwt_ckg) / sum(head_count) AS price,
           dense_rank() OVER (PARTITION BY category ORDER BY week) AS step
    FROM ${priced_lots} GROUP BY category, saleyard, weight_range, week),
links AS (
    SELECT now.category, now.week, count(base.heads) AS matched_items,
           coalesce(sum(base.heads * now.price) / sum(base.heads * base.price), 1) AS link
    FROM items now
    LEFT JOIN items base ON base.category = now.category AND base.saleyard = now.saleyard
                        AND base.weight_range = now.weight_range AND base.step = now.step - 1
    GROUP BY ALL)
SELECT *, 100 * product(link) OVER (PARTITION BY category ORDER BY week) AS price_index FROM links
