SELECT row_number() OVER (ORDER BY is_total, band)::INT AS position, band AS weight_range,
       format('{:,.2f}', coalesce(sum(h_kg) / nullif(sum(h), 0), 0)) AS avg_liveweight_kg,
       format('{:,.2f}', coalesce(sum(h_per_kg) / nullif(sum(h), 0), 0)) AS avg_price_per_kg,
       format('{:,.2f}', coalesce(sum(h_per_head) / nullif(sum(h), 0), 0)) AS avg_price_per_head
FROM ${banded_lots}
WHERE report_date > DATE '2025-04-16' - 60 AND category IN ('Steer', 'Heifer', 'Cow')
GROUP BY band, is_total
