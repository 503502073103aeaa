-- Attempts, successes, failures, accounts and typed logins per calendar day.
SELECT CAST(time AS DATE) AS date,
       count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE login_result = 1)::BIGINT AS successes,
       count(*) FILTER (WHERE login_result IS DISTINCT FROM 1)::BIGINT AS failures,
       count(DISTINCT uid) FILTER (WHERE login_result = 1 AND uid > 0)::BIGINT AS accounts,
       count(DISTINCT user_login)::BIGINT AS typed
FROM wp_simple_login_log
GROUP BY 1
