SELECT saleyard,
       string_agg(strftime(report_date, '%-d %B %Y'), ', ' ORDER BY report_date) AS report_dates
FROM (SELECT DISTINCT saleyard, report_date
      FROM ${clean_lots}
      WHERE report_date > DATE '2025-04-16' - 60 AND category IN ('Steer', 'Heifer'))
GROUP BY saleyard
