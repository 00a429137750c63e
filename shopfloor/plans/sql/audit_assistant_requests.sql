-- How each assistant request kept the rules; repeated steps count once.
WITH steps AS (
  SELECT DISTINCT request_id, step, tool, tool_input, observation FROM agent_traces
), known AS (
  SELECT *, COALESCE(tool = 'sql_db_query', FALSE) AS query, LAG(tool) OVER w AS tool_before, ROW_NUMBER() OVER w AS place
  FROM steps WINDOW w AS (PARTITION BY request_id ORDER BY step)
)
SELECT request_id, COUNT(*) FILTER (query) AS queries, BOOL_OR(place = 1 AND COALESCE(tool = 'sql_db_list_tables', FALSE)) AS tables_first,
  COUNT(*) FILTER (query AND COALESCE(tool_before <> 'sql_db_query_checker', TRUE)) AS unchecked_queries,
  COUNT(*) FILTER (query AND regexp_matches(tool_input, '(?i)^\s*(insert|update|delete|drop)([^\p{L}\p{N}_]|$)')) AS write_queries,
  COUNT(*) FILTER (query AND starts_with(observation, 'Error')) AS failed_queries,
  MAX_BY(starts_with(observation, 'Error'), step) FILTER (query) AS ended_in_error
FROM known GROUP BY request_id
