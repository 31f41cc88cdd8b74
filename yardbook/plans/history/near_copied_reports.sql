WITH lines AS ${distinct_lines}
SELECT a.report_date, a.saleyard AS saleyard_a, b.saleyard AS saleyard_b, count(*) AS shared_lines,
       count(*) / (a.line_count + b.line_count - count(*)) AS similarity
FROM lines a
JOIN lines b ON a.report_date = b.report_date AND a.line IS NOT DISTINCT FROM b.line
WHERE a.saleyard < b.saleyard
GROUP BY a.report_date, a.saleyard, b.saleyard, a.line_count, b.line_count
HAVING similarity >= 0.8
