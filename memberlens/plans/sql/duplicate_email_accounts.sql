-- Lower-cased emails with several accounts or several profiles.
WITH a AS (
  SELECT lower(user_email) AS email, count(*) AS accounts FROM wp_users
  WHERE user_email IS NOT NULL AND user_email <> '' GROUP BY 1
), p AS (
  SELECT lower(email) AS email, count(DISTINCT profile_id) AS profiles FROM audience_members
  WHERE email IS NOT NULL AND email <> '' GROUP BY 1
)
SELECT coalesce(a.email, p.email) AS email, coalesce(a.accounts, 0)::BIGINT AS accounts,
       coalesce(p.profiles, 0)::BIGINT AS profiles
FROM a FULL JOIN p ON a.email = p.email
WHERE coalesce(a.accounts, 0) > 1 OR coalesce(p.profiles, 0) > 1
