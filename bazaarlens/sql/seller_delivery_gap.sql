, ship AS (
  SELECT DISTINCT order_id, seller_id, customer_state, days_total_fulfillment FROM abt
  WHERE days_total_fulfillment IS NOT NULL AND customer_state IS NOT NULL AND seller_id IS NOT NULL),
bb AS (SELECT customer_state, avg(days_total_fulfillment) AS buyer_state_days FROM dlv GROUP BY customer_state),
sm AS (
  SELECT s.seller_state, sh.seller_id, sh.days_total_fulfillment, bb.buyer_state_days
  FROM ship sh JOIN sellers s ON s.seller_id = sh.seller_id JOIN bb ON bb.customer_state = sh.customer_state)
SELECT seller_state,
       CAST(count(*) AS BIGINT) AS n_shipments,
       CAST(count(DISTINCT seller_id) AS BIGINT) AS n_sellers,
       avg(days_total_fulfillment) AS mean_days,
       median(days_total_fulfillment) AS median_days,
       avg(buyer_state_days) AS buyer_base_days,
       avg(days_total_fulfillment - buyer_state_days) AS excess_days
FROM sm GROUP BY seller_state
