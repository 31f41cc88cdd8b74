WITH weighted AS ${weighted_lots},
days AS (SELECT DISTINCT weight_range, report_date FROM weighted WHERE report_date >= '2024-01-01')
SELECT d.weight_range, d.report_date, sum(h) AS heads,
       sum(h_kg) / nullif(sum(h), 0) AS avg_liveweight_kg,
       sum(h_per_kg) / nullif(sum(h), 0) AS avg_price_per_kg,
       sum(h_per_head) / nullif(sum(h), 0) AS avg_price_per_head
FROM days d
JOIN weighted l ON l.weight_range = d.weight_range
               AND l.report_date BETWEEN d.report_date - 6 AND d.report_date
GROUP BY ALL
