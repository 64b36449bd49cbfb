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
lm AS (
  SELECT collection_id, vec_id, dense,
    row_number() OVER (PARTITION BY collection_id ORDER BY md5('42:' || u.vec_id::VARCHAR), vec_id)::INTEGER AS landmark_rank
  FROM usable u
  QUALIFY landmark_rank <= 200
),
k AS (
  SELECT a.vec_id, a.collection_id, b.landmark_rank,
    exp(-list_sum(list_transform(range(1, len(a.dense) + 1), lambda i: (a.dense[i] - b.dense[i]) * (a.dense[i] - b.dense[i]))) / 200.0) AS kv
  FROM usable a JOIN lm b USING (collection_id)
)
SELECT vec_id, collection_id, list(kv ORDER BY landmark_rank) AS kernel FROM k GROUP BY 1, 2
