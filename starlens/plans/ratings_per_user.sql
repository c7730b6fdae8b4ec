SELECT user_id, count(*) AS n FROM clean GROUP BY user_id
