SELECT user_id, movie_id, rating, user_seen, movie_seen
FROM outer_l WHERE held AND NOT (user_seen AND movie_seen)
