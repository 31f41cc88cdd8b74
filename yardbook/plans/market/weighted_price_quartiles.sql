SELECT report_month, category, weight_range, any_value(whole) AS heads,
       min(avg_lwt_ckg) FILTER (below >= 0.25 * whole) AS q1_ckg,
       min(avg_lwt_ckg) FILTER (below >= 0.5 * whole) AS median_ckg,
       min(avg_lwt_ckg) FILTER (below >= 0.75 * whole) AS q3_ckg
FROM (SELECT *, sum(head_count) OVER (stock ORDER BY avg_lwt_ckg) AS below,
             sum(head_count) OVER stock AS whole
      FROM ${priced_lots}
      WINDOW stock AS (PARTITION BY report_month, category, weight_range))
GROUP BY report_month, category, weight_range
