-- Live subscriptions per product id on their line items.
SELECT m.meta_value AS product_id, count(DISTINCT p.ID)::BIGINT AS live_subscriptions,
       m.meta_value IN ('52101','52102','52110','52111','52112','52120','52121','52130','60007') AS membership
FROM wp_posts p
JOIN wp_woocommerce_order_items i ON i.order_id = p.ID AND i.order_item_type = 'line_item'
JOIN wp_woocommerce_order_itemmeta m ON m.order_item_id = i.order_item_id
     AND m.meta_key = '_product_id' AND m.meta_value IS NOT NULL
WHERE p.post_type = 'shop_subscription'
  AND p.post_status IN ('wc-active', 'wc-on-hold', 'wc-pending-cancel')
GROUP BY m.meta_value
