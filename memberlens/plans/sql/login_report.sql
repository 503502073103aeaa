-- Login attempts since 2023-01-01: account email on success, typed text otherwise.
SELECT l.id, CAST(l.time AS DATE) AS date,
       CASE WHEN x.e IN ('', 'NULL') THEN '' ELSE x.e END AS email,
       CASE WHEN l.login_result = 1 THEN 'Success' ELSE 'Failed' END AS logged_in
FROM wp_simple_login_log l
LEFT JOIN wp_users u ON u.ID = l.uid
CROSS JOIN LATERAL (SELECT CASE WHEN l.login_result = 1 THEN coalesce(u.user_email, '')
                                ELSE l.user_login END AS e) x
WHERE l.time >= TIMESTAMP '2023-01-01 00:00:00'
