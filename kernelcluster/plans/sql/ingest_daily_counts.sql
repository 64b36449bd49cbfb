SELECT collection_id, (observed_at AT TIME ZONE 'UTC')::DATE AS day,
  replace(lower(regexp_replace(source, '^\s+|\s+$', '', 'g')), '_', '-') AS source,
  count(*) AS deliveries, count(DISTINCT vec_id) AS vectors,
  sum(CASE WHEN epoch_us(ingested_at) - epoch_us(observed_at) > 86400000000 THEN 1 ELSE 0 END)::BIGINT AS late
FROM vectors GROUP BY 1, 2, 3
