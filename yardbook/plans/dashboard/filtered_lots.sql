SELECT *
FROM ${clean_lots}
WHERE report_date > DATE '2025-04-16' - 90
  AND category IN ('Steer', 'Heifer')
  AND weight_range IN ('280-330', '330-400', 'nan')
  AND sale_prefix IN ('Feeder', 'Restocker')
