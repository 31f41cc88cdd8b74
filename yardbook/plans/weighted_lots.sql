-- Clean lots with their week, their heads, and each metric multiplied by those heads.
SELECT *,
       date_trunc('week', report_date)::DATE AS week,
       coalesce(head_count, 0) AS h,
       coalesce(head_count * 100 * avg_price_head / nullif(avg_lwt_ckg, 0), 0) AS h_kg,
       coalesce(head_count * avg_lwt_ckg / 100, 0) AS h_per_kg,
       coalesce(head_count * avg_price_head, 0) AS h_per_head
FROM ${clean_lots}
