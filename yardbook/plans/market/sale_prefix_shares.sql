SELECT *, heads / sum(heads) OVER buyers AS head_share,
       dollars / nullif(sum(dollars) OVER buyers, 0) AS dollar_share
FROM (SELECT week, category, sale_prefix, sum(h) AS heads, sum(greatest(h_per_head, 0)) AS dollars
      FROM ${weighted_lots} WHERE report_date IS NOT NULL AND h > 0 GROUP BY ALL)
WINDOW buyers AS (PARTITION BY week, category)
