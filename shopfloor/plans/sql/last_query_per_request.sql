-- Per request, the input and result of its last sql_db_query step.
SELECT request_id,
  arg_max(tool_input, step) FILTER (WHERE tool = 'sql_db_query') AS sql_query,
  arg_max(observation, step) FILTER (WHERE tool = 'sql_db_query') AS sql_result
FROM agent_traces
GROUP BY request_id
