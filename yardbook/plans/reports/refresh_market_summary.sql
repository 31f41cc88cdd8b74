SELECT coalesce(band, 'Grand Total') AS weight_range, band IS NULL AS is_total,
       count(*) AS lot_count,
       coalesce(sum(head_count * 100 * avg_price_head / nullif(avg_lwt_ckg, 0))
                / nullif(sum(head_count), 0), 0) AS avg_liveweight_kg,
       coalesce(sum(head_count * avg_lwt_ckg / 100) / nullif(sum(head_count), 0), 0)
           AS avg_price_per_kg,
       coalesce(sum(head_count * avg_price_head) / nullif(sum(head_count), 0), 0)
           AS avg_price_per_head
FROM (SELECT *, coalesce(trim(weight_range, ${white_space}), 'nan') AS band FROM ${ingest_reports})
WHERE report_date > DATE '2025-04-16' - 30
GROUP BY ROLLUP (band)
HAVING count(*) > 0
