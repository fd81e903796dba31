SELECT segment, 100.0 * count(*) / (SELECT count(*) FROM seg) AS user_share_pct,
       100.0 * CAST(sum(CAST(monetary AS DECIMAL(18,2))) AS DOUBLE) / (SELECT CAST(sum(CAST(monetary AS DECIMAL(18,2))) AS DOUBLE) FROM seg) AS revenue_share_pct,
       avg(monetary) / nullif((SELECT avg(monetary) FROM seg), 0) AS value_lift
FROM seg GROUP BY segment
