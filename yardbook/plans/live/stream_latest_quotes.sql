SELECT saleyard, category, weight_range, report_date, sum(head_count) AS heads,
       sum(head_count * avg_lwt_ckg) / sum(head_count) AS price_ckg
FROM ${priced_lots}
GROUP BY saleyard, category, weight_range, report_date
QUALIFY report_date = max(report_date) OVER (PARTITION BY saleyard, category, weight_range)
