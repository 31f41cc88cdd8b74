WITH quotes AS (
    SELECT saleyard, weight_range, week, sum(head_count) AS heads,
           sum(head_count * avg_lwt_ckg) / sum(head_count) AS price_ckg
    FROM ${priced_lots}
    WHERE report_date BETWEEN DATE '2024-01-01' AND DATE '2025-04-16'
    GROUP BY ALL),
calendar AS (
    SELECT saleyard, weight_range,
           unnest(generate_series(min(week), DATE '2025-04-14', INTERVAL 7 DAY))::DATE AS week
    FROM quotes GROUP BY saleyard, weight_range)
SELECT calendar.*, if(quotes.week = calendar.week, heads, 0) AS heads,
       quotes.week AS quoted_week, price_ckg
FROM calendar ASOF JOIN quotes USING (saleyard, weight_range, week)
