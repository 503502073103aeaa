-- Share of the subscriptions begun in a month that paid a renewal in each later month.
WITH attrs AS (
  SELECT post_id, max(meta_value) FILTER (WHERE meta_key = '_billing_period') AS period,
         max(meta_value) FILTER (WHERE meta_key = '_subscription_renewal') AS renewal
  FROM wp_postmeta GROUP BY post_id
), begun AS (
  SELECT p.ID, date_trunc('month', p.post_date)::DATE AS cohort_month,
         CASE WHEN a.period IS NULL OR a.period IN ('', 'NULL') THEN '' ELSE a.period END AS billing_period
  FROM wp_posts p LEFT JOIN attrs a ON a.post_id = p.ID
  WHERE p.post_type = 'shop_subscription' AND p.post_status <> 'wc-pending'
), paid AS (
  SELECT DISTINCT b.*, datediff('month', b.cohort_month, o.post_date::DATE) AS month_no, date_trunc('month', o.post_date)::DATE AS month
  FROM wp_posts o JOIN attrs a ON a.post_id = o.ID JOIN begun b ON a.renewal = b.ID::VARCHAR
  WHERE o.post_type = 'shop_order' AND o.post_status = 'wc-completed'
), calendar AS (
  SELECT *, unnest(range(0, 1 + datediff('month', cohort_month, (SELECT max(month) FROM paid)))) AS month_no
  FROM (SELECT cohort_month, billing_period, count(*) AS subscriptions FROM begun GROUP BY 1, 2)
)
SELECT c.cohort_month, c.billing_period, c.month_no::INT AS month_no, c.subscriptions, count(DISTINCT p.ID)::BIGINT AS renewed,
       count(DISTINCT p.ID) / any_value(c.subscriptions) AS retention
FROM calendar c LEFT JOIN paid p USING (cohort_month, billing_period, month_no) GROUP BY ALL
