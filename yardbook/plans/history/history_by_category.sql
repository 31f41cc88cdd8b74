SELECT category, left(category, 31) AS sheet, count(*) AS lot_count,
       coalesce(sum(head_count), 0) AS heads
FROM ${finite_lots}
WHERE category IS NOT NULL
GROUP BY category
