SELECT 'outer' AS split, count(*) AS n_input, count(*) FILTER (WHERE held) AS n_held,
       count(*) FILTER (WHERE held AND NOT (user_seen AND movie_seen)) AS n_cold,
       count(*) - count(*) FILTER (WHERE held) + count(*) FILTER (WHERE held AND NOT (user_seen AND movie_seen)) AS n_rest,
       count(*) FILTER (WHERE held AND user_seen AND movie_seen) AS n_holdout
FROM outer_l
UNION ALL
SELECT 'inner', count(*), count(*) FILTER (WHERE held),
       count(*) FILTER (WHERE held AND NOT (user_seen AND movie_seen)),
       count(*) FILTER (WHERE NOT held),
       count(*) FILTER (WHERE held AND user_seen AND movie_seen)
FROM inner_l
