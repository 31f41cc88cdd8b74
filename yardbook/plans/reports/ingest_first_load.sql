WITH extracted AS ${extract_lots},
landed AS (
    SELECT saleyard, report_date, count(DISTINCT delivery_id) AS deliveries, count(*) AS rows_read
    FROM extracted GROUP BY ALL),
kept AS (
    SELECT saleyard, report_date, count(*) AS rows_stored, coalesce(sum(head_count), 0) AS heads
    FROM (SELECT DISTINCT * EXCLUDE (delivery_id, line_no) FROM extracted) GROUP BY ALL)
SELECT * FROM landed JOIN kept USING (saleyard, report_date)
