-- The member dimension after merging the current accounts into an empty one.
WITH attrs AS (
  SELECT user_id,
         max(CASE WHEN meta_key = 'first_name' THEN meta_value END) AS first_name,
         max(CASE WHEN meta_key = 'last_name' THEN meta_value END) AS last_name
  FROM wp_usermeta WHERE meta_value IS NOT NULL GROUP BY user_id
)
SELECT u.ID AS user_id, lower(u.user_email) AS email, a.first_name, a.last_name,
       u.user_registered AS registered, false AS deleted
FROM wp_users u LEFT JOIN attrs a ON a.user_id = u.ID
