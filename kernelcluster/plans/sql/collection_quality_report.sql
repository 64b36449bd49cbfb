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
keys AS (SELECT collection_id FROM collections UNION SELECT collection_id FROM vectors),
d AS (SELECT collection_id, count(*) AS deliveries FROM vectors GROUP BY 1),
c AS (
  SELECT collection_id, count(*) AS current,
    sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END)::BIGINT AS valid,
    sum(CASE WHEN reason IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS invalid,
    sum(CASE WHEN label IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_labels
  FROM checked GROUP BY 1
)
SELECT k.collection_id, k.collection_id IN (SELECT collection_id FROM collections) AS known,
  coalesce(d.deliveries, 0) AS deliveries, coalesce(c.current, 0) AS current, coalesce(c.valid, 0) AS valid,
  coalesce(c.invalid, 0) AS invalid, coalesce(c.null_labels, 0) AS null_labels
FROM keys k LEFT JOIN d USING (collection_id) LEFT JOIN c USING (collection_id)
