SELECT segment, mean_recency, mean_frequency, mean_monetary,
  CASE WHEN max(mean_recency) OVER () > 0 THEN mean_recency / max(mean_recency) OVER () ELSE 0.0 END AS recency_norm,
  CASE WHEN max(mean_frequency) OVER () > 0 THEN mean_frequency / max(mean_frequency) OVER () ELSE 0.0 END AS frequency_norm,
  CASE WHEN max(mean_monetary) OVER () > 0 THEN mean_monetary / max(mean_monetary) OVER () ELSE 0.0 END AS monetary_norm
FROM (SELECT segment, avg(recency) AS mean_recency, avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary FROM seg GROUP BY segment)
