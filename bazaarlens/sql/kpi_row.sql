SELECT CAST(count(*) AS BIGINT) AS total_users,
       CAST(sum(CAST(monetary AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       CASE WHEN count(*) > 0 THEN round_even(100.0 * count(*) FILTER (WHERE segment = 'VIP Loyalists') / count(*), 1) ELSE 0.0 END AS vip_ratio_pct,
       (SELECT CASE WHEN count(*) > 0 THEN round_even(100.0 * (SELECT count(*) FROM co) / count(*), 1) ELSE 0.0 END FROM shop_orders) AS quality_pass_pct
FROM seg
