WITH cen AS (SELECT DISTINCT ON (model_id, cluster) * FROM centers ORDER BY model_id, cluster),
rows AS (SELECT cen.*, c.num_features FROM cen LEFT JOIN collections c USING (collection_id)),
eq AS (
  SELECT model_id, sum(m * (m - 1) // 2)::BIGINT AS equal_centres
  FROM (SELECT model_id, center, count(*) AS m FROM cen GROUP BY 1, 2) GROUP BY 1
)
SELECT r.model_id, min(r.collection_id) AS collection_id, count(*) AS k,
  bool_and(coalesce(len(r.center) = r.num_features, false)) AND count(DISTINCT r.collection_id) = 1 AS width_ok,
  min(r.cluster) = 0 AND max(r.cluster) = count(*) - 1 AND count(DISTINCT r.cluster) = count(*) AS numbering_ok,
  coalesce(any_value(eq.equal_centres), 0) AS equal_centres,
  bool_and(coalesce(list_bool_and(list_transform(r.center, lambda x: isfinite(x))), true)) AS finite
FROM rows r LEFT JOIN eq USING (model_id) GROUP BY r.model_id
