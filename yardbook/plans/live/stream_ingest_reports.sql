SELECT DISTINCT * EXCLUDE (delivery_id, line_no) FROM ${extract_lots}
