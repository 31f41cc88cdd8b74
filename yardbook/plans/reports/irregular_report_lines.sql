SELECT delivery_id, line_no,
       CASE WHEN NOT in_table THEN if(len(fields) >= len(headings), 'after_table', NULL)
            WHEN len(fields) < len(headings) THEN 'short'
            WHEN line_text = header THEN 'repeated_header'
            WHEN line_text LIKE '%"%' THEN 'quoted'
            WHEN len(fields) > len(headings) THEN 'surplus_fields'
            WHEN regexp_full_match(line_text, ',+') THEN 'only_commas' END AS reason,
       line_text
FROM ${report_lines}
WHERE line_no > header_no AND reason IS NOT NULL
