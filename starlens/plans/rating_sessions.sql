dated AS (SELECT * FROM clean WHERE rated_at BETWEEN 1 AND 253402300799),
starts AS (
  SELECT *, CASE WHEN rated_at - lag(rated_at) OVER w <= 1800 THEN 0 ELSE 1 END AS is_start
  FROM dated WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY rated_at, is_start DESC, movie_id
                                ROWS UNBOUNDED PRECEDING) AS sitting
  FROM starts
)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, sitting
