WITH v AS (
  SELECT vec_id, collection_id, label, indices, "values", count(*) AS d,
    min(ingested_at) AS lo, max(ingested_at) AS hi
  FROM vectors GROUP BY vec_id, collection_id, label, indices, "values"
)
SELECT vec_id, sum(d)::BIGINT AS deliveries, count(*) AS versions, min(lo) AS first_ingested, max(hi) AS last_ingested
FROM v GROUP BY vec_id HAVING count(*) >= 2
