SELECT user_id FROM (SELECT DISTINCT user_id FROM clean)
ORDER BY md5(concat_ws(':', '1', user_id)), user_id LIMIT 100
