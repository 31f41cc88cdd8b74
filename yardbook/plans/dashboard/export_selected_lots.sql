SELECT *, left(category, 31) AS sheet
FROM ${clean_lots}
WHERE report_date > DATE '2025-04-16' - 30 AND category = 'Bullock'
  AND weight_range IN ('520-750', '750-1000') AND sale_prefix = 'Processor'
