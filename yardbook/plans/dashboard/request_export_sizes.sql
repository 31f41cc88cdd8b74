WITH selected AS (
    SELECT request_id, saleyard, report_date, count(*) AS n
    FROM ${request_lots}
    WHERE in_window AND in_categories AND in_bands AND in_prefixes
    GROUP BY ALL),
counted AS (SELECT request_id, sum(n)::BIGINT AS n, count(*) AS reports FROM selected GROUP BY ALL),
exported AS (
    SELECT request_id, count(*) AS n
    FROM (SELECT DISTINCT request_id, saleyard FROM selected)
    JOIN (SELECT DISTINCT request_id, report_date FROM selected) USING (request_id)
    JOIN ${clean_lots} USING (saleyard, report_date)
    GROUP BY ALL)
SELECT request_id, coalesce(counted.n, 0) AS selected_lots, coalesce(reports, 0) AS reports_used,
       coalesce(if(all_filters, counted.n, exported.n), 0) AS export_lots
FROM dashboard_requests
LEFT JOIN counted USING (request_id)
LEFT JOIN exported USING (request_id)
