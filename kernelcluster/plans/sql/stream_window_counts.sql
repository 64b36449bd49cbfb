WITH w AS (
  SELECT collection_id, observed_at,
    max(observed_at) OVER (ORDER BY ingested_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prior_max
  FROM vectors
)
SELECT collection_id,
  make_timestamptz((epoch_us(observed_at) // 3600000000) * 3600000000) AS window_start,
  count(*) AS deliveries
FROM w WHERE prior_max IS NULL OR observed_at >= prior_max - INTERVAL 24 HOUR
GROUP BY 1, 2
