-- Addresses with at least 20 failures in sliding 15-minute windows every 5 minutes.
WITH f AS (
  SELECT time, ip, user_login FROM wp_simple_login_log
  WHERE login_result IS DISTINCT FROM 1 AND ip IS NOT NULL
), w AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, time) - k * INTERVAL 5 MINUTE AS window_start, ip, user_login
  FROM f, range(3) t(k)
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, ip,
       count(*)::BIGINT AS failures, count(DISTINCT user_login)::BIGINT AS logins
FROM w GROUP BY window_start, ip HAVING count(*) >= 20
