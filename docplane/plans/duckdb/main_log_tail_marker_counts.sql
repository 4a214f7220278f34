WITH t AS (SELECT line FROM run_log_lines WHERE log_file = 'logs/stage1.log' ORDER BY line_no DESC LIMIT 500)
SELECT COUNT(*) FILTER (WHERE contains(line, 'INFO')) AS info, COUNT(*) FILTER (WHERE contains(line, 'SUCCESS') OR contains(line, 'Completed')) AS success,
COUNT(*) FILTER (WHERE contains(line, 'WARNING')) AS warning, COUNT(*) FILTER (WHERE contains(line, 'ERROR')) AS error FROM t
