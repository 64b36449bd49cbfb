WITH cur AS (
  SELECT * FROM vectors
  QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY ingested_at DESC) = 1
),
checked AS (
  SELECT cur.*, c.num_features,
    CASE
      WHEN cur.indices IS NULL OR cur."values" IS NULL THEN 'null_vector'
      WHEN c.num_features IS NULL THEN 'unknown_collection'
      WHEN len(cur.indices) <> len(cur."values") THEN 'length_mismatch'
      WHEN NOT coalesce(list_bool_and(list_transform(range(1, len(cur.indices)),
                lambda i: cur.indices[i] < cur.indices[i + 1])), true) THEN 'index_order'
      WHEN NOT coalesce(list_bool_and(list_transform(cur.indices,
                lambda i: i >= 1 AND i <= c.num_features)), true) THEN 'index_range'
      WHEN NOT coalesce(list_bool_and(list_transform(cur."values", lambda x: isfinite(x))), true) THEN 'non_finite'
    END AS reason
  FROM cur LEFT JOIN collections c USING (collection_id)
),
usable AS (
  SELECT *,
    CASE WHEN label IS NULL OR isnan(label) THEN NULL ELSE TRY_CAST(trunc(label) AS INTEGER) END AS label_int,
    list_transform(range(1, num_features + 1),
      lambda p: coalesce("values"[list_position(indices, p)], 0.0)) AS dense
  FROM checked WHERE reason IS NULL
),
cnt AS (SELECT collection_id, count(*) AS n FROM usable GROUP BY 1),
r AS (
  SELECT run_id, collection_id, k::INTEGER AS k, coalesce(target_dim, 2 * k)::INTEGER AS target_dim,
    coalesce(sketch_size, 10 * coalesce(target_dim, 2 * k))::INTEGER AS sketch_size,
    coalesce(sigma, 10.0) AS sigma, coalesce(seed, 42)::BIGINT AS seed, max_iter::INTEGER AS max_iter,
    coalesce(nmi_average, 'geometric') AS nmi_average
  FROM runs
),
r2 AS (
  SELECT r.*, coalesce(cnt.n, 0) AS n, least(r.sketch_size, coalesce(cnt.n, 0))::BIGINT AS landmarks,
    r.collection_id IN (SELECT collection_id FROM collections) AS known
  FROM r LEFT JOIN cnt USING (collection_id)
),
resolved AS (
  SELECT *, ceil(landmarks / 2)::BIGINT AS features,
    CASE
      WHEN NOT known THEN 'unknown_collection'
      WHEN n = 0 THEN 'no_vectors'
      WHEN k < 2 THEN 'k_below_2'
      WHEN NOT (sigma > 0 AND isfinite(sigma)) THEN 'bad_sigma'
      WHEN target_dim > ceil(landmarks / 2) THEN 'target_dim_above_features'
    END AS reason
  FROM r2
)
SELECT run_id, collection_id, k, target_dim, sketch_size, sigma, seed, max_iter, nmi_average, landmarks, features,
  reason IS NULL AS accepted, reason
FROM resolved
