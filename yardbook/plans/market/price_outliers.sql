SELECT saleyard, report_date, category, weight_range, sale_prefix, head_count, avg_lwt_ckg,
       median_ckg,
       quantile_disc(abs(avg_lwt_ckg - median_ckg), 0.5)
           OVER (PARTITION BY category, weight_range, week) AS deviation_ckg
FROM (SELECT *, quantile_disc(avg_lwt_ckg, 0.5)
                    OVER (PARTITION BY category, weight_range, week) AS median_ckg
      FROM ${priced_lots})
QUALIFY deviation_ckg > 0 AND abs(avg_lwt_ckg - median_ckg) > 6 * deviation_ckg
