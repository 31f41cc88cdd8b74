SELECT saleyard, report_date, min(saleyard) OVER equal AS first_saleyard,
       count(*) OVER equal AS group_size, line_count
FROM (SELECT saleyard, report_date, line_count, list(line ORDER BY line) AS content
      FROM ${distinct_lines} GROUP BY ALL)
WINDOW equal AS (PARTITION BY report_date, content)
QUALIFY group_size > 1
