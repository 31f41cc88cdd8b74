SELECT * FROM ${finite_lots}
UNION
SELECT * EXCLUDE (delivery_id, line_no) FROM ${extract_lots}
