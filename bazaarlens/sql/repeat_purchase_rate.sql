SELECT first_month, CAST(count(*) AS BIGINT) AS n_users, CAST(count(*) FILTER (WHERE frequency >= 2) AS BIGINT) AS n_repeat,
       100.0 * count(*) FILTER (WHERE frequency >= 2) / count(*) AS repeat_pct
FROM (SELECT r.customer_unique_id, r.frequency, f.first_month FROM rfm r
      LEFT JOIN (SELECT DISTINCT customer_unique_id, first_month FROM ufm) f ON r.customer_unique_id = f.customer_unique_id)
GROUP BY ROLLUP (first_month)
