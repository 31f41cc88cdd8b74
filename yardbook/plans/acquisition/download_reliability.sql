SELECT saleyard, count(*) AS attempts, count(*) FILTER (outcome = 'saved') AS saved,
       count(*) FILTER (outcome = 'timeout') AS timeouts,
       count(*) FILTER (outcome = 'error') AS errors,
       count(DISTINCT report_date) AS reports,
       count(DISTINCT report_date) FILTER (attempt_no > 1) AS reports_retried,
       reports - count(DISTINCT report_date) FILTER (outcome = 'saved') AS reports_unsaved
FROM ${attempt_entries}
WHERE named
GROUP BY saleyard
