SELECT customer_unique_id,
  CASE WHEN sr > 0 THEN (ln(1 + recency) - mr) / sr ELSE 0.0 END AS r_z,
  CASE WHEN sf > 0 THEN (ln(1 + frequency) - mf) / sf ELSE 0.0 END AS f_z,
  CASE WHEN sm > 0 THEN (ln(1 + monetary) - mm_) / sm ELSE 0.0 END AS m_z
FROM rfm, (SELECT avg(ln(1 + recency)) AS mr, stddev_pop(ln(1 + recency)) AS sr,
                  avg(ln(1 + frequency)) AS mf, stddev_pop(ln(1 + frequency)) AS sf,
                  avg(ln(1 + monetary)) AS mm_, stddev_pop(ln(1 + monetary)) AS sm FROM rfm)
