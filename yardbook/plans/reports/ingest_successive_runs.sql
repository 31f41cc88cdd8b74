WITH months AS (
    SELECT delivery_id, date_trunc('month', landed_at)::DATE AS run_month FROM ${named_files}),
first_seen AS (
    SELECT * EXCLUDE (run_month), min(run_month) AS since
    FROM (SELECT *, '-infinity'::DATE AS run_month FROM ${finite_lots}
          UNION ALL
          SELECT * EXCLUDE (delivery_id, line_no)
          FROM ${extract_lots} JOIN months USING (delivery_id))
    GROUP BY ALL)
SELECT run_month,
       count(*) FILTER (status = 'accepted') AS files_accepted,
       count(*) FILTER (status = 'ignored') AS files_ignored,
       count(*) FILTER (status NOT IN ('accepted', 'ignored')) AS files_rejected,
       sum(row_count)::BIGINT AS rows_read,
       (SELECT count(*) FROM first_seen WHERE since = run_month) AS rows_added,
       (SELECT count(*) FROM first_seen WHERE since <= run_month) AS history_rows
FROM ${triage_report_files} JOIN months USING (delivery_id)
GROUP BY run_month
