-- The 100 typed logins with most failures.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_login) AS INTEGER) AS rank,
         user_login, count(*)::BIGINT AS failures, count(DISTINCT ip)::BIGINT AS ips,
         min(time) AS first_failure, max(time) AS last_failure
  FROM wp_simple_login_log
  WHERE login_result IS DISTINCT FROM 1
  GROUP BY user_login)
WHERE rank <= 100
