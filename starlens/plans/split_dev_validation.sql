SELECT user_id, movie_id, rating, rated_at, title, genres,
       held AND user_seen AND movie_seen AS in_validation
FROM outer_l
