SELECT saleyard, report_month, sum(head_count) AS heads,
       sum(head_count * avg_lwt_ckg) / sum(head_count * market) AS premium_ratio
FROM (SELECT *, sum(head_count * avg_lwt_ckg) OVER peers / sum(head_count) OVER peers AS market
      FROM ${priced_lots}
      WINDOW peers AS (PARTITION BY category, weight_range, week))
GROUP BY ALL
