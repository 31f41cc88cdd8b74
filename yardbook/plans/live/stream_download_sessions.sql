WITH tries AS (
    SELECT saleyard, outcome, make_timestamp(epoch_us(attempted_at)) AS moment,
           epoch_us(attempted_at)
               - lag(epoch_us(attempted_at)) OVER (PARTITION BY saleyard ORDER BY attempted_at)
               AS pause
    FROM ${attempt_entries}
    WHERE saleyard <> '')
SELECT saleyard, min(moment) AS first_at, max(moment) AS last_at, count(*) AS attempts,
       count(*) FILTER (outcome = 'saved') AS saved
FROM (SELECT *, count(*) FILTER (pause > 600000000)
                    OVER (PARTITION BY saleyard ORDER BY moment) AS visit
      FROM tries)
GROUP BY saleyard, visit
