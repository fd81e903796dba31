SELECT segment, round_even(avg(recency), 1) AS avg_recency, round_even(avg(frequency), 1) AS avg_frequency,
       round_even(avg(monetary), 1) AS avg_monetary,
       round_even(CAST(sum(CAST(monetary AS DECIMAL(18,2))) AS DOUBLE), 1) AS total_revenue,
       CAST(count(*) AS BIGINT) AS user_count,
       round_even(100.0 * count(*) / (SELECT count(*) FROM seg), 1) AS user_share_pct
FROM seg GROUP BY segment
