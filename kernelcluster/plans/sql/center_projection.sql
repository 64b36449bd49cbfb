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
cen AS (SELECT DISTINCT ON (model_id, cluster) * FROM centers ORDER BY model_id, cluster),
good_models AS (
  SELECT model_id, min(collection_id) AS collection_id FROM cen LEFT JOIN collections c USING (collection_id)
  GROUP BY model_id
  HAVING bool_and(coalesce(len(center) = c.num_features, false)) AND count(DISTINCT collection_id) = 1
),
mc AS (SELECT cen.model_id, cen.collection_id, cen.cluster, cen.center FROM cen JOIN good_models USING (model_id)),
dist AS (
  SELECT mc.model_id, u.vec_id, u.label_int, mc.cluster,
    list_sum(list_transform(range(1, len(u.dense) + 1), lambda i: (u.dense[i] - mc.center[i]) * (u.dense[i] - mc.center[i]))) AS d2,
    list_sum(list_transform(range(1, len(u.dense) + 1), lambda i: u.dense[i] * mc.center[i])) AS dot
  FROM usable u JOIN mc USING (collection_id)
),
nearest AS (
  SELECT model_id, vec_id, label_int, cluster, d2 FROM dist
  QUALIFY row_number() OVER (PARTITION BY model_id, vec_id ORDER BY d2, cluster) = 1
)
SELECT model_id, vec_id, list(dot ORDER BY cluster) AS scores FROM dist GROUP BY 1, 2
