mu AS (SELECT avg(rating) AS mu FROM clean),
bi AS (SELECT c.movie_id, sum(c.rating - mu.mu) / (count(*) + 3) AS b_i, count(*) AS n_i
       FROM clean c, mu GROUP BY c.movie_id),
bu AS (
  SELECT c.user_id, sum(c.rating - mu.mu - e.b_i) / (count(*) + 3) AS b_u
  FROM clean c JOIN bi e ON c.movie_id = e.movie_id, mu GROUP BY c.user_id),
later AS (
  SELECT user_id, movie_id, rating FROM valid_lines
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, line_id DESC) = 1),
options AS (
  SELECT u.user_id, e.movie_id, e.n_i, round(mu.mu + e.b_i + u.b_u, 9) AS pred
  FROM bu u CROSS JOIN bi e CROSS JOIN mu
  WHERE e.movie_id IN (SELECT movie_id FROM movies) AND u.user_id IN (SELECT user_id FROM later)
    AND NOT EXISTS (SELECT 1 FROM clean r WHERE r.user_id = u.user_id AND r.movie_id = e.movie_id)),
judged AS (SELECT DISTINCT user_id FROM options JOIN later USING (user_id, movie_id)),
lists AS (
  SELECT 'predicted' AS recommender, user_id, movie_id FROM options
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY pred DESC, movie_id) <= 10
  UNION ALL
  SELECT 'most_rated', user_id, movie_id FROM options
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n_i DESC, movie_id) <= 10)
SELECT recommender, count(DISTINCT user_id) AS n_users, count(*) AS n_recommended, count(rating) AS n_hits,
       count(DISTINCT CASE WHEN rating IS NOT NULL THEN user_id END) / count(DISTINCT user_id) AS hit_rate,
       avg(rating) AS mean_rating
FROM lists LEFT JOIN later USING (user_id, movie_id)
WHERE user_id IN (SELECT user_id FROM judged)
GROUP BY recommender
