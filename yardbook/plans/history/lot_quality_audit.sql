SELECT coalesce(trim(saleyard, ${white_space}), 'nan') AS saleyard, count(*) AS lot_count,
       count(*) - count(DISTINCT lot) AS surplus_copies,
       count(*) FILTER (report_date IS NULL) AS undated,
       count(*) FILTER (coalesce(trim(category, ${white_space}), '') = ''
                        OR coalesce(trim(weight_range, ${white_space}), '') = ''
                        OR coalesce(trim(sale_prefix, ${white_space}), '') = '') AS unlabelled,
       count(*) FILTER ((head_count > 0) IS NOT TRUE) AS bad_heads,
       count(*) FILTER ((avg_lwt_ckg > 0 AND avg_price_head > 0) IS NOT TRUE) AS unpriced,
       count(*) FILTER (avg_lwt_ckg < min_lwt_ckg OR avg_lwt_ckg > max_lwt_ckg
                        OR avg_price_head < min_price_head
                        OR avg_price_head > max_price_head) AS out_of_range
FROM ${finite_lots} lot
GROUP BY 1
