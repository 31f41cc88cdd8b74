-- Deliveries with the fault in their name or else their report, and their stripped lines.
WITH dated AS (
    SELECT *, if(regexp_matches(file_name, '\d\d-\d\d-\d{4}\.csv$'),
                 try_strptime(right(file_name, 14), '%d-%m-%Y.csv')::DATE, NULL) AS name_date
    FROM report_files)
SELECT delivery_id, file_name, make_timestamp(epoch_us(landed_at)) AS landed_at,
       CASE WHEN file_name NOT LIKE '%.csv' OR file_name LIKE 'combined%' THEN 'ignored'
            WHEN length(file_name) <= 15 THEN 'short_name'
            WHEN name_date IS NULL THEN 'bad_date' END AS fault,
       if(fault IS NULL, trim(replace(left(file_name, -15), '_', ' '), ${white_space}), NULL)
           AS saleyard,
       if(fault IS NULL, name_date, NULL) AS report_date,
       regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r\n|\r|\n') AS lines
FROM dated
