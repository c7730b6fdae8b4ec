SELECT count(*) AS n_rows, 6 AS n_columns,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) AS n_genres
FROM rated
