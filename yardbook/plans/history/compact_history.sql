SELECT date_trunc('month', report_date)::DATE AS report_month,
       sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       coalesce(sum(copies * head_count), 0) AS heads_before,
       coalesce(sum(head_count), 0) AS heads_after
FROM (SELECT *, count(*) AS copies FROM ${finite_lots} GROUP BY ALL)
GROUP BY report_month
