WITH known AS (
    SELECT [
        ('category', 'Category'),
        ('weight_range', 'Weight Range'),
        ('sale_prefix', 'Sale Prefix'),
        ('head_count', 'Head Count'),
        ('head_change', 'Head Change'),
        ('min_lwt_ckg', 'Min Lwt c/kg'),
        ('max_lwt_ckg', 'Max Lwt c/kg'),
        ('avg_lwt_ckg', 'Avg Lwt c/kg'),
        ('avg_lwt_change', 'Avg Lwt Change'),
        ('min_price_head', 'Min $/Head'),
        ('max_price_head', 'Max $/Head'),
        ('avg_price_head', 'Avg $/Head')] AS pairs),
layouts AS (
    SELECT header, headings, (FROM known) AS pairs,
           count(*) AS deliveries, count(DISTINCT saleyard) AS saleyards,
           min(report_date) AS first_date, max(report_date) AS last_date
    FROM ${report_lines} JOIN ${named_files} USING (delivery_id)
    WHERE line_no = header_no
    GROUP BY header, headings)
SELECT header, deliveries, saleyards, first_date, last_date,
       coalesce(
           array_to_string([p[1] FOR p IN pairs IF NOT list_contains(headings, p[2])], ','), '')
           AS missing_columns,
       len([h FOR h IN headings IF NOT list_contains([p[2] FOR p IN pairs], h)])::INT
           AS unknown_fields
FROM layouts
