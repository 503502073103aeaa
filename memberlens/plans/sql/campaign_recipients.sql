-- Recipients of every campaign, segments taking precedence over lists.
WITH kinds AS (
  SELECT audience_id,
         CASE WHEN bool_or(kind = 'segment') THEN 'segment' WHEN bool_or(kind = 'list') THEN 'list' END AS kind
  FROM audience_members GROUP BY 1
)
SELECT DISTINCT a.campaign_id, m.profile_id, m.email
FROM (SELECT id AS campaign_id, unnest(audiences) AS audience_id FROM campaigns) a
JOIN kinds k ON k.audience_id = a.audience_id
JOIN audience_members m ON m.audience_id = a.audience_id AND m.kind = k.kind
WHERE m.profile_id IS NOT NULL AND m.profile_id <> '' AND m.email IS NOT NULL AND m.email <> ''
