vals AS (SELECT user_id, avg(rating) AS m FROM clean GROUP BY user_id HAVING count(*) >= 100),
xs AS (SELECT m AS x FROM vals),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30 AS w FROM xs),
binned AS (
  SELECT CAST(CASE WHEN hi = lo THEN 0
              ELSE least(floor(round((x - lo) / (hi - lo) * 30, 9)), 29) END AS INTEGER) AS bin,
         lo, w
  FROM xs, b)
SELECT bin, lo + bin * w AS lo_edge, lo + (bin + 1) * w AS hi_edge, count(*) AS n_users
FROM binned GROUP BY bin, lo, w
