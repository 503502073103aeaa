-- Failed attempts per typed login in ten-minute windows.
SELECT time_bucket(INTERVAL 10 MINUTE, time) AS window_start, user_login,
       time_bucket(INTERVAL 10 MINUTE, time) + INTERVAL 10 MINUTE AS window_end, count(*)::BIGINT AS failures
FROM wp_simple_login_log WHERE login_result IS DISTINCT FROM 1
GROUP BY 1, 2
