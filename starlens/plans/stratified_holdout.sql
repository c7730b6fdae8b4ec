q AS (SELECT quantile_cont(rating, [0, 0.25, 0.5, 0.75]) AS q FROM clean),
s AS (
  SELECT c.*,
         (CASE WHEN rating > q[2] AND q[2] > q[1] THEN 1 ELSE 0 END
        + CASE WHEN rating > q[3] AND q[3] > q[2] THEN 1 ELSE 0 END
        + CASE WHEN rating > q[4] AND q[4] > q[3] THEN 1 ELSE 0 END) AS stratum,
         md5(concat_ws(':', '1', user_id, movie_id)) AS h
  FROM clean c, q)
SELECT user_id, movie_id, rating, CAST(stratum AS INTEGER) AS stratum,
       row_number() OVER (PARTITION BY stratum ORDER BY h, user_id, movie_id)
         <= ceil(0.1 * count(*) OVER (PARTITION BY stratum)) AS held
FROM s
