-- Lots as stored, with NaN and infinite measures made null.
SELECT saleyard, report_date, category, weight_range, sale_prefix,
       if(isfinite(head_count), head_count, NULL) AS head_count,
       if(isfinite(head_change), head_change, NULL) AS head_change,
       if(isfinite(min_lwt_ckg), min_lwt_ckg, NULL) AS min_lwt_ckg,
       if(isfinite(max_lwt_ckg), max_lwt_ckg, NULL) AS max_lwt_ckg,
       if(isfinite(avg_lwt_ckg), avg_lwt_ckg, NULL) AS avg_lwt_ckg,
       if(isfinite(avg_lwt_change), avg_lwt_change, NULL) AS avg_lwt_change,
       if(isfinite(min_price_head), min_price_head, NULL) AS min_price_head,
       if(isfinite(max_price_head), max_price_head, NULL) AS max_price_head,
       if(isfinite(avg_price_head), avg_price_head, NULL) AS avg_price_head
FROM lots
