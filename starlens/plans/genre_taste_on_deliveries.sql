latest AS (
  SELECT * FROM valid_lines
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, line_id DESC) = 1
),
scoring AS (
  SELECT * FROM latest
  WHERE user_id IN (SELECT user_id FROM clean) AND movie_id IN (SELECT movie_id FROM clean)
),
mu AS (SELECT avg(rating) AS mu FROM clean),
bi AS (SELECT movie_id, sum(rating - mu) / (count(*) + 3) AS b_i FROM clean, mu GROUP BY movie_id),
bu AS (SELECT user_id, sum(rating - mu - b_i) / (count(*) + 3) AS b_u FROM clean JOIN bi USING (movie_id), mu GROUP BY user_id),
movie_genres AS (
  SELECT DISTINCT movie_id, genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
  WHERE genre <> ''
),
tastes AS (
  SELECT user_id, genre, sum(rating - mu - b_i - b_u) / (count(*) + 3) AS taste
  FROM clean JOIN bi USING (movie_id) JOIN bu USING (user_id) JOIN movie_genres USING (movie_id), mu
  GROUP BY user_id, genre
),
liked AS (
  SELECT s.user_id, s.movie_id, avg(coalesce(t.taste, 0)) AS liking
  FROM scoring s JOIN movie_genres g ON g.movie_id = s.movie_id
       LEFT JOIN tastes t ON t.user_id = s.user_id AND t.genre = g.genre
  GROUP BY s.user_id, s.movie_id
)
SELECT s.user_id, s.movie_id, s.rating, mu + b_i + b_u AS baseline, mu + b_i + b_u + coalesce(l.liking, 0) AS pred
FROM scoring s JOIN bi ON bi.movie_id = s.movie_id JOIN bu ON bu.user_id = s.user_id
     LEFT JOIN liked l ON l.user_id = s.user_id AND l.movie_id = s.movie_id, mu
