WITH joined AS (
    SELECT * EXCLUDE (day), min(day) AS since
    FROM (SELECT *, '-infinity'::DATE AS day FROM ${finite_lots}
          UNION ALL
          SELECT * EXCLUDE (delivery_id, line_no)
          FROM ${extract_lots}
          JOIN (SELECT delivery_id, landed_at::DATE FROM ${named_files}) USING (delivery_id))
    GROUP BY ALL),
placed AS (
    SELECT date_trunc('week', report_date)::DATE AS week,
           coalesce(trim(weight_range, ${white_space}), 'nan') AS weight_range, since,
           coalesce(head_count, 0) AS h, coalesce(head_count * avg_price_head, 0) AS dollars
    FROM joined WHERE report_date >= DATE '2024-01-01'),
revisions AS (
    SELECT DISTINCT week, weight_range, since AS revised_on FROM placed WHERE isfinite(since))
SELECT week, weight_range, revised_on, count(*) FILTER (since = revised_on) AS lots_added,
       sum(dollars) FILTER (since < revised_on) / nullif(sum(h) FILTER (since < revised_on), 0)
           AS price_before,
       sum(dollars) FILTER (since <= revised_on) / nullif(sum(h) FILTER (since <= revised_on), 0)
           AS price_after
FROM revisions JOIN placed USING (week, weight_range)
GROUP BY ALL
