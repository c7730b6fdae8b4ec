SELECT user_id, movie_id, rating, rated_at, title, genres, held AS in_test
FROM inner_l WHERE NOT held OR (user_seen AND movie_seen)
