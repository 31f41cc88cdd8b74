WITH RECURSIVE follows AS (
    SELECT *, count(*) OVER (PARTITION BY saleyard) AS followers
    FROM (SELECT DISTINCT user_name, saleyard FROM ${user_favourites})),
links AS (
    SELECT a.saleyard, b.saleyard AS other
    FROM follows a JOIN follows b USING (user_name)
    GROUP BY a.saleyard, b.saleyard, a.followers, b.followers
    HAVING count(*) >= 2 AND 5 * count(*) >= a.followers + b.followers - count(*)),
reached(saleyard, followers, other) AS (
    SELECT saleyard, followers, saleyard FROM follows
    UNION
    SELECT r.saleyard, r.followers, l.other FROM reached r JOIN links l ON l.saleyard = r.other)
SELECT saleyard, followers, min(other) AS circuit, count(*) AS circuit_size
FROM reached
GROUP BY ALL
