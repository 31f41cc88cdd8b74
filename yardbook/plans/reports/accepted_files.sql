-- The deliveries that yield lots, numbered from the latest back within each report.
SELECT delivery_id, saleyard, report_date, make_timestamp(epoch_us(f.landed_at)) AS landed_at,
       row_number() OVER (PARTITION BY saleyard, report_date
                          ORDER BY f.landed_at DESC, delivery_id DESC) AS age
FROM ${triage_report_files} JOIN report_files f USING (delivery_id)
WHERE status = 'accepted'
