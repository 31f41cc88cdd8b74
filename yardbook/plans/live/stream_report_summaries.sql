SELECT saleyard, report_date, delivery_id, count(*) AS lot_count,
       coalesce(sum(head_count), 0) AS heads,
       coalesce(sum(head_count * 100 * avg_price_head / nullif(avg_lwt_ckg, 0))
                / nullif(sum(head_count), 0), 0) AS avg_liveweight_kg,
       coalesce(sum(head_count * avg_lwt_ckg / 100) / nullif(sum(head_count), 0), 0)
           AS avg_price_per_kg,
       coalesce(sum(head_count * avg_price_head) / nullif(sum(head_count), 0), 0)
           AS avg_price_per_head
FROM ${extract_lots}
WHERE delivery_id IN (SELECT delivery_id FROM ${accepted_files} WHERE age = 1)
GROUP BY ALL
