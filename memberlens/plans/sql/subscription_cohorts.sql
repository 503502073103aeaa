-- Members by month of first subscription.
WITH owner AS (
  SELECT post_id, max(meta_value) AS v FROM wp_postmeta
  WHERE meta_key = '_customer_user' AND meta_value IS NOT NULL GROUP BY post_id
), owned AS (
  SELECT p.ID AS subscription_id, u.ID AS user_id, p.post_date, p.post_status, p.post_parent
  FROM wp_posts p JOIN owner o ON o.post_id = p.ID
  JOIN wp_users u ON regexp_full_match(o.v, '[0-9]+') AND u.ID = TRY_CAST(o.v AS BIGINT)
  WHERE p.post_type = 'shop_subscription'
), first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY post_date, subscription_id) AS rn
    FROM owned WHERE post_status <> 'wc-pending') WHERE rn = 1
), paying AS (
  SELECT DISTINCT user_id FROM owned s
  WHERE s.post_status <> 'wc-pending' AND s.post_parent > 0
    AND EXISTS (SELECT 1 FROM wp_posts o WHERE o.ID = s.post_parent
                AND o.post_type = 'shop_order' AND o.post_status = 'wc-completed')
), live AS (
  SELECT DISTINCT user_id FROM owned WHERE post_status IN ('wc-active', 'wc-on-hold', 'wc-pending-cancel')
)
SELECT date_trunc('month', f.post_date)::DATE AS cohort_month, count(*)::BIGINT AS members,
       count(l.user_id)::BIGINT AS live_now,
       count(*) FILTER (WHERE f.post_status = 'wc-cancelled')::BIGINT AS first_cancelled,
       count(p.user_id)::BIGINT AS paying
FROM first f LEFT JOIN live l USING (user_id) LEFT JOIN paying p USING (user_id)
GROUP BY 1
