WITH cur AS (
  SELECT * FROM vectors WHERE ingested_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY ingested_at DESC) = 1
)
SELECT vec_id, collection_id, label, indices, "values", source, observed_at, ingested_at FROM cur
