-- The distinct lines of every dated report, and how many the report has.
SELECT *, count(*) OVER (PARTITION BY saleyard, report_date) AS line_count
FROM (SELECT DISTINCT saleyard, report_date,
             (category, weight_range, sale_prefix, head_count, head_change,
              min_lwt_ckg, max_lwt_ckg,
              avg_lwt_ckg, avg_lwt_change, min_price_head, max_price_head, avg_price_head) AS line
      FROM ${clean_lots}
      WHERE report_date IS NOT NULL)
