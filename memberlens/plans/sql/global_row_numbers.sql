-- Global positions of the login report rows by time, then id.
SELECT row_number() OVER (ORDER BY time, id)::BIGINT AS row_no, id
FROM wp_simple_login_log WHERE time >= TIMESTAMP '2023-01-01 00:00:00'
