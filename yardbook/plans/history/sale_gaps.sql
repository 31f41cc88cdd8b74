WITH days AS (
    SELECT DISTINCT saleyard, report_date FROM ${clean_lots} WHERE report_date IS NOT NULL),
gaps AS (
    SELECT saleyard, report_date AS after_date,
           lead(report_date) OVER (PARTITION BY saleyard ORDER BY report_date) AS before_date,
           (before_date - after_date)::INT AS gap_days
    FROM days)
SELECT *, quantile_disc(gap_days, 0.5) OVER (PARTITION BY saleyard) AS usual_days
FROM gaps
QUALIFY gap_days >= 2 * usual_days
