-- The raw text of every lot's fields.
SELECT delivery_id, line_no,
       fields[list_position(headings, 'Category')] AS category,
       fields[list_position(headings, 'Weight Range')] AS weight_range,
       fields[list_position(headings, 'Sale Prefix')] AS sale_prefix,
       fields[list_position(headings, 'Head Count')] AS head_count,
       fields[list_position(headings, 'Head Change')] AS head_change,
       fields[list_position(headings, 'Min Lwt c/kg')] AS min_lwt_ckg,
       fields[list_position(headings, 'Max Lwt c/kg')] AS max_lwt_ckg,
       fields[list_position(headings, 'Avg Lwt c/kg')] AS avg_lwt_ckg,
       fields[list_position(headings, 'Avg Lwt Change')] AS avg_lwt_change,
       fields[list_position(headings, 'Min $/Head')] AS min_price_head,
       fields[list_position(headings, 'Max $/Head')] AS max_price_head,
       fields[list_position(headings, 'Avg $/Head')] AS avg_price_head
FROM ${report_lines}
WHERE in_table AND len(fields) >= len(headings)
