, sold AS (
  SELECT a.product_category_name, a.price,
         (SELECT arg_max(k.unit_cost, k.valid_from) FROM product_costs k
          WHERE k.product_id = a.product_id AND k.valid_from <= a.purchase_dt) AS unit_cost
  FROM abt a),
totals AS (
  SELECT product_category_name, count(*) AS n_items, count(price + unit_cost) AS n_costed,
         coalesce(sum(CAST(price AS DECIMAL(18,2))) FILTER (unit_cost IS NOT NULL), 0) AS revenue,
         coalesce(sum(CAST(unit_cost AS DECIMAL(18,2))) FILTER (price IS NOT NULL), 0) AS cost
  FROM sold GROUP BY product_category_name)
SELECT product_category_name, n_items, n_costed, CAST(revenue AS DOUBLE) AS revenue, CAST(cost AS DOUBLE) AS cost,
       CAST(revenue - cost AS DOUBLE) AS margin,
       CASE WHEN revenue <> 0 THEN 100 * CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct
FROM totals
