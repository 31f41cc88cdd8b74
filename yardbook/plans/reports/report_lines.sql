-- The header of each well-named file, and every line after it.
WITH numbered AS (
    SELECT delivery_id, generate_subscripts(lines, 1)::INT AS line_no,
           trim(unnest(lines), ${white_space}) AS line_text
    FROM ${named_files}
    WHERE fault IS NULL),
headers AS (
    SELECT delivery_id, min(line_no) AS header_no, arg_min(line_text, line_no) AS header
    FROM numbered WHERE line_text LIKE 'Category,%' GROUP BY delivery_id)
SELECT *, string_split(header, ',') AS headings, string_split(line_text, ',') AS fields,
       line_no > header_no
           AND bool_and(line_text <> '') OVER (PARTITION BY delivery_id ORDER BY line_no)
           AS in_table
FROM numbered JOIN headers USING (delivery_id)
WHERE line_no >= header_no
