WITH arrivals AS (
    SELECT min(landed_at)::DATE AS arrived, arrived - report_date AS delay
    FROM ${accepted_files} GROUP BY saleyard, report_date)
SELECT date_trunc('week', arrived)::DATE AS week, count(*) AS reports,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay BETWEEN 0 AND 6) AS fresh,
       count(*) FILTER (delay >= 7) AS backfill, max(delay)::INT AS max_delay_days
FROM arrivals
GROUP BY week
