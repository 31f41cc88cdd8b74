SELECT saleyard, report_date, planned.file_name, count(attempt_id) AS attempts,
       CASE WHEN bool_or(outcome = 'saved') THEN 'saved' WHEN attempts > 0 THEN 'failed'
            ELSE 'untried' END AS status,
       min(make_timestamp(epoch_us(attempted_at))) FILTER (outcome = 'saved') AS saved_at
FROM ${plan_downloads} planned LEFT JOIN ${attempt_entries} USING (saleyard, report_date)
GROUP BY saleyard, report_date, planned.file_name
