WITH al AS (
  SELECT a.*, regexp_replace(regexp_replace(line, '\r$', ''), '^\s+|\s+$', '', 'g') AS txt FROM assignment_lines a
),
al2 AS (
  SELECT *, CASE WHEN txt <> '' THEN regexp_split_to_array(txt, '\s+') END AS tk FROM al
),
cls AS (
  SELECT *,
    CASE
      WHEN txt = '' THEN NULL
      WHEN NOT list_bool_and(list_transform(tk, lambda t: regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS INTEGER) IS NOT NULL)) THEN 'bad_token'
      WHEN len(tk) % 2 = 1 THEN 'odd_count'
    END AS reason
  FROM al2
),
cls2 AS (
  SELECT *, CASE WHEN txt = '' THEN 'skipped' WHEN reason IS NULL THEN 'good' ELSE 'bad' END AS st FROM cls
),
pairs AS (
  SELECT run_id, line_id, p::INTEGER AS pair_no,
    TRY_CAST(tk[2 * p - 1] AS INTEGER) AS label, TRY_CAST(tk[2 * p] AS INTEGER) AS prediction
  FROM (SELECT *, unnest(range(1, len(tk) // 2 + 1)) AS p FROM cls2 WHERE st = 'good')
)
SELECT run_id, line_id, pair_no, label, prediction FROM pairs
