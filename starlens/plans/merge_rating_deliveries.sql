candidates AS (
  SELECT user_id, movie_id, rating, rated_at, 'snapshot' AS source, CAST(NULL AS BIGINT) AS line_id FROM clean
  UNION ALL
  SELECT user_id, movie_id, rating, rated_at, 'delivery' AS source, line_id FROM valid_lines
)
SELECT user_id, movie_id, rating, rated_at, source, line_id FROM (
  SELECT *, row_number() OVER (
      PARTITION BY user_id, movie_id
      ORDER BY rated_at DESC NULLS LAST, (source = 'delivery') DESC, line_id DESC NULLS LAST, rating DESC) AS rn
  FROM candidates)
WHERE rn = 1
