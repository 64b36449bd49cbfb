WITH toks AS (
  SELECT s.*, regexp_replace(regexp_replace(regexp_replace(line, '\r$', ''), '#.*$', ''), '^\s+|\s+$', '', 'g') AS txt
  FROM svm_lines s
),
split AS (
  SELECT *, regexp_split_to_array(txt, '[ \t]+') AS tk FROM toks
),
ent AS (
  SELECT *, tk[1] AS lab_tok,
    list_transform(tk[2:], lambda t: {'ok': regexp_full_match(t, '([+-]?[0-9]+):([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)'),
      'idx': TRY_CAST(regexp_extract(t, '^([+-]?[0-9]+):([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$', 1) AS INTEGER),
      'val': TRY_CAST(regexp_extract(t, '^([+-]?[0-9]+):([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$', 2) AS DOUBLE)}) AS es
  FROM split
),
parsed AS (
  SELECT line_id, file_path, line_no, txt, es,
    CASE WHEN regexp_full_match(lab_tok, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lab_tok AS DOUBLE) END AS lab,
    list_transform(es, lambda e: e.idx) AS idx,
    list_transform(es, lambda e: e.val) AS val,
    regexp_extract(file_path, '(^|/)incoming/([^/]+)', 2) AS coll
  FROM ent
),
status AS (
  SELECT *,
    CASE
      WHEN txt = '' THEN NULL
      WHEN lab IS NULL OR NOT isfinite(lab) THEN 'bad_label'
      WHEN NOT coalesce(list_bool_and(list_transform(es, lambda e: e.ok AND e.idx IS NOT NULL AND e.val IS NOT NULL AND isfinite(e.val))), true) THEN 'bad_token'
      WHEN coalesce(list_bool_or(list_transform(idx, lambda i: i < 1)), false) THEN 'index_zero'
      WHEN NOT coalesce(list_bool_and(list_transform(range(1, len(idx)), lambda i: idx[i] < idx[i + 1])), true) THEN 'index_order'
    END AS reason,
    CASE WHEN txt = '' THEN 'skipped' END AS skip
  FROM parsed
),
lines AS (
  SELECT *, CASE WHEN skip IS NOT NULL THEN 'skipped' WHEN reason IS NULL THEN 'good' ELSE 'rejected' END AS st
  FROM status
)
SELECT coll AS collection, count(*) AS num_lines, max(coalesce(list_max(idx), 0))::INTEGER AS num_features
FROM lines WHERE st = 'good' GROUP BY 1
