SELECT user_name, saleyard, count(DISTINCT report_date) AS reports,
       max(report_date) AS latest_date, max(landed_at) AS last_landed_at
FROM ${user_favourites} JOIN ${accepted_files} USING (saleyard)
GROUP BY ALL
