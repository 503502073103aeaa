-- One row per paying member with the first subscription's date, status and plan.
WITH owner AS (
  SELECT post_id, max(meta_value) AS v FROM wp_postmeta
  WHERE meta_key = '_customer_user' AND meta_value IS NOT NULL GROUP BY post_id
), owned AS (
  SELECT p.ID AS subscription_id, u.ID AS user_id, p.post_date, p.post_status, p.post_parent
  FROM wp_posts p JOIN owner o ON o.post_id = p.ID
  JOIN wp_users u ON regexp_full_match(o.v, '[0-9]+') AND u.ID = TRY_CAST(o.v AS BIGINT)
  WHERE p.post_type = 'shop_subscription'
), paying AS (
  SELECT DISTINCT user_id FROM owned s
  WHERE s.post_status <> 'wc-pending' AND s.post_parent > 0
    AND EXISTS (SELECT 1 FROM wp_posts o WHERE o.ID = s.post_parent
                AND o.post_type = 'shop_order' AND o.post_status = 'wc-completed')
), first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY post_date, subscription_id) AS rn
    FROM owned WHERE post_status <> 'wc-pending') WHERE rn = 1
), period AS (
  SELECT post_id, max(meta_value) AS v FROM wp_postmeta
  WHERE meta_key = '_billing_period' AND meta_value IS NOT NULL GROUP BY post_id
), names AS (
  SELECT user_id,
         max(CASE WHEN meta_key = 'first_name' THEN meta_value END) AS first_name,
         max(CASE WHEN meta_key = 'last_name' THEN meta_value END) AS last_name
  FROM wp_usermeta WHERE meta_value IS NOT NULL GROUP BY user_id
), cancels AS (
  SELECT user_id, count(DISTINCT subscription_id) AS n FROM owned
  WHERE post_status = 'wc-cancelled' GROUP BY user_id
), named AS (
  SELECT f.*, trim(coalesce(n.first_name, '') || ' ' || coalesce(n.last_name, '')) AS nm,
         b.v AS plan, u.user_email
  FROM first f
  JOIN paying USING (user_id)
  JOIN wp_users u ON u.ID = f.user_id
  LEFT JOIN names n ON n.user_id = f.user_id
  LEFT JOIN period b ON b.post_id = f.subscription_id
)
SELECT x.user_id,
       CAST(x.post_date AS DATE) AS date,
       lower(x.user_email) AS email,
       CASE WHEN x.nm IN ('', 'NULL') THEN 'N/A' ELSE x.nm END AS name,
       CASE x.post_status WHEN 'wc-active' THEN 'Active' WHEN 'wc-cancelled' THEN 'Cancelled'
            WHEN 'wc-pending-cancel' THEN 'Pending Cancel' WHEN 'wc-on-hold' THEN 'On Hold'
            ELSE x.post_status END AS status,
       CASE WHEN x.plan IS NULL OR x.plan IN ('', 'NULL') THEN ''
            WHEN x.plan = 'month' THEN 'Monthly' WHEN x.plan = 'year' THEN 'Yearly'
            ELSE x.plan END AS payment_plan,
       coalesce(c.n, 0)::BIGINT AS number_of_cancels
FROM named x LEFT JOIN cancels c ON c.user_id = x.user_id
