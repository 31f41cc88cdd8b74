-- Dated clean lots with positive heads and a positive price per kg.
SELECT *,
       date_trunc('week', report_date)::DATE AS week,
       date_trunc('month', report_date)::DATE AS report_month
FROM ${clean_lots}
WHERE report_date IS NOT NULL AND head_count > 0 AND avg_lwt_ckg > 0
