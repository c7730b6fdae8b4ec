vals AS (SELECT movie_id, count(*) AS n FROM clean GROUP BY movie_id),
xs AS (SELECT log10(n) AS x FROM vals),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30 AS w FROM xs),
binned AS (
  SELECT CAST(CASE WHEN hi = lo THEN 0
              ELSE least(floor(round((x - lo) / (hi - lo) * 30, 9)), 29) END AS INTEGER) AS bin,
         lo, w
  FROM xs, b)
SELECT bin, pow(10, lo + bin * w) AS lo_edge, pow(10, lo + (bin + 1) * w) AS hi_edge, count(*) AS n_movies
FROM binned GROUP BY bin, lo, w
