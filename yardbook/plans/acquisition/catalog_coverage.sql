WITH marked AS (
    SELECT saleyard, if(verdict = 'listed', report_date, NULL) AS day, file_name IS NULL AS done
    FROM ${screen_catalog} LEFT JOIN ${plan_downloads} USING (saleyard, report_date)
    WHERE verdict <> 'empty')
SELECT saleyard, count(DISTINCT day) AS offered, count(DISTINCT day) FILTER (done) AS downloaded,
       offered - downloaded AS pending, max(day) AS latest_offered,
       max(day) FILTER (done) AS latest_downloaded, min(day) FILTER (NOT done) AS oldest_pending
FROM marked
GROUP BY saleyard
