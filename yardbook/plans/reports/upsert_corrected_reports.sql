WITH winners AS (FROM ${accepted_files} WHERE age = 1)
SELECT * FROM ${finite_lots} old
WHERE NOT EXISTS (
    FROM winners w
    WHERE w.report_date = old.report_date AND w.saleyard = trim(old.saleyard, ${white_space}))
UNION
SELECT * EXCLUDE (delivery_id, line_no) FROM ${extract_lots} SEMI JOIN winners USING (delivery_id)
