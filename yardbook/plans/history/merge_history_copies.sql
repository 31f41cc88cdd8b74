SELECT * FROM ${finite_lots}
UNION
SELECT * EXCLUDE (line_no) FROM ${import_history_csv}
