WITH t AS (SELECT line FROM run_log_lines WHERE log_file = 'logs/stage1.log' ORDER BY line_no DESC LIMIT 500)
SELECT COALESCE(bool_or(contains(line, 'Stage1 processing complete')), false) AS complete FROM t
