files AS (SELECT DISTINCT file_name FROM rating_lines),
known AS (
  SELECT f.file_name, c.user_id, c.movie_id, c.rating, c.rated_at, -1 AS line_id FROM files f, clean c
  UNION ALL
  SELECT f.file_name, v.user_id, v.movie_id, v.rating, v.rated_at, v.line_id
  FROM files f JOIN valid_lines v ON v.file_name < f.file_name),
base AS (
  SELECT * FROM known
  QUALIFY row_number() OVER (PARTITION BY file_name, user_id, movie_id
                             ORDER BY rated_at DESC NULLS LAST, line_id DESC) = 1),
mu AS (SELECT file_name, avg(rating) AS mu, count(*) AS n_base FROM base GROUP BY file_name),
bi AS (SELECT file_name, movie_id, sum(rating - mu) / (count(*) + 3) AS b_i
       FROM base JOIN mu USING (file_name) GROUP BY ALL),
bu AS (SELECT file_name, user_id, sum(rating - mu - b_i) / (count(*) + 3) AS b_u
       FROM base JOIN mu USING (file_name) JOIN bi USING (file_name, movie_id) GROUP BY ALL),
first_file AS (SELECT min(file_name) AS file_name FROM files),
old_mu AS (SELECT mu FROM mu JOIN first_file USING (file_name)),
old_bi AS (SELECT movie_id, b_i FROM bi JOIN first_file USING (file_name)),
old_bu AS (SELECT user_id, b_u FROM bu JOIN first_file USING (file_name)),
errors AS (
  SELECT v.file_name, count(*) AS n_scored, sqrt(avg((v.rating - mu.mu - bi.b_i - bu.b_u) ** 2)) AS rmse_fresh,
         sqrt(avg((v.rating - old_mu.mu - old_bi.b_i - old_bu.b_u) ** 2)) AS rmse_snapshot
  FROM valid_lines v JOIN old_bi USING (movie_id) JOIN old_bu USING (user_id) CROSS JOIN old_mu
       JOIN mu ON mu.file_name = v.file_name
       JOIN bi ON bi.file_name = v.file_name AND bi.movie_id = v.movie_id
       JOIN bu ON bu.file_name = v.file_name AND bu.user_id = v.user_id
  GROUP BY v.file_name),
n_valid AS (SELECT file_name, count(*) AS n_valid FROM valid_lines GROUP BY file_name)
SELECT file_name, coalesce(n_valid, 0) AS n_valid, coalesce(n_scored, 0) AS n_scored, n_base, rmse_fresh, rmse_snapshot
FROM mu LEFT JOIN n_valid USING (file_name) LEFT JOIN errors USING (file_name)
