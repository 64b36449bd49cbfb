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
n AS (SELECT collection_id, num_features, count(*) AS n FROM usable GROUP BY 1, 2),
e AS (SELECT collection_id, unnest(indices) AS feature, unnest("values") AS x FROM usable),
s AS (
  SELECT collection_id, feature, sum(CASE WHEN x <> 0 THEN 1 ELSE 0 END) AS nz, sum(x) AS s1, sum(x * x) AS s2
  FROM e GROUP BY 1, 2
),
g AS (SELECT collection_id, n, unnest(range(1, num_features + 1)) AS feature FROM n)
SELECT g.collection_id, g.feature::INTEGER AS feature, coalesce(s.nz, 0)::BIGINT AS nonzeros,
  coalesce(s.s1, 0.0) / g.n AS mean,
  greatest(coalesce(s.s2, 0.0) / g.n - (coalesce(s.s1, 0.0) / g.n) * (coalesce(s.s1, 0.0) / g.n), 0.0) AS variance
FROM g LEFT JOIN s ON g.collection_id = s.collection_id AND g.feature = s.feature
