WITH selected AS ${export_selected_lots}
SELECT *, left(category, 31) AS sheet
FROM ${clean_lots}
WHERE report_date IN (SELECT report_date FROM selected)
  AND saleyard IN (SELECT saleyard FROM selected)
