-- One wide row per account.
WITH owner AS (
  SELECT post_id, max(meta_value) AS v FROM wp_postmeta
  WHERE meta_key = '_customer_user' AND meta_value IS NOT NULL GROUP BY post_id
), owned AS (
  SELECT p.ID AS subscription_id, u.ID AS user_id, p.post_status
  FROM wp_posts p JOIN owner o ON o.post_id = p.ID
  JOIN wp_users u ON regexp_full_match(o.v, '[0-9]+') AND u.ID = TRY_CAST(o.v AS BIGINT)
  WHERE p.post_type = 'shop_subscription'
), subs AS (
  SELECT user_id, count(*) FILTER (WHERE post_status <> 'wc-pending') AS subscriptions,
         bool_or(post_status IN ('wc-active', 'wc-on-hold', 'wc-pending-cancel')) AS live,
         count(DISTINCT subscription_id) FILTER (WHERE post_status = 'wc-cancelled') AS cancels
  FROM owned GROUP BY user_id
), logins AS (
  SELECT uid AS user_id, count(*) AS logins, max(time) AS last_login
  FROM wp_simple_login_log WHERE login_result = 1 GROUP BY uid
), pts AS (
  SELECT user_id, sum(CASE WHEN points_status = 'added' THEN coalesce(user_points, 0) ELSE 0 END) AS points_added,
         sum(CASE WHEN points_status = 'deducted' THEN coalesce(user_points, 0) ELSE 0 END) AS points_deducted
  FROM wp_wlpoints_user_points GROUP BY user_id
), unl AS (
  SELECT user_id, count(DISTINCT module_id) AS unlocked FROM wp_wlpoints_user_points
  WHERE points_flag = 'redeemed' AND module_id IS NOT NULL
    AND module_id NOT IN (5, 6, 10, 16, 21, 25, 31, 39, 48, 65, 66, 67, 68, 69, 70, 71, 72, 73, 74, 75, 104, 107)
  GROUP BY user_id
), metric AS (
  SELECT max(metric_id) FILTER (WHERE metric_name = 'Opened Email') AS o,
         max(metric_id) FILTER (WHERE metric_name = 'Clicked Email') AS k
  FROM email_events
), pe AS (
  SELECT DISTINCT profile_id, lower(email) AS email FROM audience_members
  WHERE profile_id IS NOT NULL AND email IS NOT NULL AND email <> ''
), act AS (
  SELECT pe.email, count(DISTINCT e.event_id) FILTER (WHERE e.metric_id = m.o) AS opened,
         count(DISTINCT e.event_id) FILTER (WHERE e.metric_id = m.k) AS clicked
  FROM email_events e, metric m, pe
  WHERE pe.profile_id = e.profile_id AND (e.metric_id = m.o OR e.metric_id = m.k)
  GROUP BY pe.email
)
SELECT u.ID AS user_id, lower(u.user_email) AS email,
       coalesce(s.subscriptions, 0)::BIGINT AS subscriptions, coalesce(s.live, false) AS live,
       coalesce(s.cancels, 0)::BIGINT AS cancels, coalesce(l.logins, 0)::BIGINT AS logins, l.last_login,
       coalesce(p.points_added, 0)::BIGINT AS points_added, coalesce(p.points_deducted, 0)::BIGINT AS points_deducted,
       coalesce(n.unlocked, 0)::BIGINT AS unlocked, coalesce(a.opened, 0)::BIGINT AS opened,
       coalesce(a.clicked, 0)::BIGINT AS clicked
FROM wp_users u
LEFT JOIN subs s ON s.user_id = u.ID LEFT JOIN logins l ON l.user_id = u.ID
LEFT JOIN pts p ON p.user_id = u.ID LEFT JOIN unl n ON n.user_id = u.ID
LEFT JOIN act a ON a.email = lower(u.user_email)
