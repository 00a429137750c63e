-- Query patterns of the assistant. Numbers are replaced twice, as neighbours share the character between them.
WITH runs AS (
  SELECT DISTINCT request_id, step, tool_input, observation FROM agent_traces WHERE tool = 'sql_db_query'
), texts AS (
  SELECT request_id, observation, regexp_replace(tool_input, '''(?:[^'']|'''')*''?', '?', 'g') AS q FROM runs
), once AS (
  SELECT request_id, observation,
    regexp_replace(q, '(^|[^\p{L}_0-9.])\.*[0-9][0-9.]*($|[^\p{L}_0-9.])', '\1?\2', 'g') AS q FROM texts
), twice AS (
  SELECT request_id, observation,
    regexp_replace(q, '(^|[^\p{L}_0-9.])\.*[0-9][0-9.]*($|[^\p{L}_0-9.])', '\1?\2', 'g') AS q FROM once
), patterns AS (
  SELECT request_id, observation, ltrim(rtrim(regexp_replace(lower(q), '[ \t\r\n]+', ' ', 'g'), ' ;'), ' ') AS pattern FROM twice
)
SELECT pattern, COUNT(*) AS runs, COUNT(DISTINCT request_id) AS requests,
  COUNT(*) FILTER (WHERE starts_with(observation, 'Error')) AS failed_runs
FROM patterns GROUP BY pattern
