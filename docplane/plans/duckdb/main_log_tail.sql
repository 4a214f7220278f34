SELECT line_no, line FROM run_log_lines WHERE log_file = 'logs/stage1.log' ORDER BY line_no DESC LIMIT 500
