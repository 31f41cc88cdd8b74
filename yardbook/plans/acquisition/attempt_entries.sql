-- Distinct attempts with stripped text, and the date where it is readable.
SELECT *,
       if(regexp_full_match(raw_date, '\d\d?/\d\d?/\d{4}'),
          try_strptime(raw_date, '%d/%m/%Y')::DATE, NULL) AS report_date,
       coalesce(saleyard <> '' AND report_date IS NOT NULL, false) AS named
FROM (SELECT * REPLACE (trim(saleyard, ${white_space}) AS saleyard,
                        trim(raw_date, ${white_space}) AS raw_date)
      FROM (SELECT DISTINCT * FROM download_attempts))
