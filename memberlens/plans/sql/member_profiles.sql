-- One row per account with its optional attributes as columns.
WITH attrs AS (
  SELECT user_id,
         max(CASE WHEN meta_key = 'first_name' THEN meta_value END) AS first_name,
         max(CASE WHEN meta_key = 'last_name' THEN meta_value END) AS last_name,
         max(CASE WHEN meta_key = 'billing_phone' THEN meta_value END) AS billing_phone
  FROM wp_usermeta WHERE meta_value IS NOT NULL GROUP BY user_id
)
SELECT u.ID AS user_id, lower(u.user_email) AS email, a.first_name, a.last_name,
       CASE WHEN trim(coalesce(a.first_name, '') || ' ' || coalesce(a.last_name, '')) IN ('', 'NULL')
            THEN 'N/A' ELSE trim(coalesce(a.first_name, '') || ' ' || coalesce(a.last_name, '')) END AS full_name,
       a.billing_phone
FROM wp_users u LEFT JOIN attrs a ON a.user_id = u.ID
