SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS n_pos, CAST(coalesce(sum(neg), 0) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM (SELECT monetary, pos, neg, coalesce(sum(neg) OVER (ORDER BY monetary ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
      FROM (SELECT monetary, count(*) FILTER (WHERE is_churn = 1) AS pos, count(*) FILTER (WHERE is_churn = 0) AS neg FROM rfm GROUP BY monetary))
