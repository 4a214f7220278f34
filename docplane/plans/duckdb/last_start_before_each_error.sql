WITH e AS (SELECT line_no, log_file FROM run_log_lines WHERE contains(line, ' - ERROR - ')),
s AS (SELECT line_no AS start_line_no, log_file, trim(substr(line, strpos(line, 'Starting Stage1 for collection: ') + 32)) AS started_collection FROM run_log_lines WHERE contains(line, 'Starting Stage1 for collection: '))
SELECT e.line_no, e.log_file, s.start_line_no, s.started_collection FROM e ASOF LEFT JOIN s ON e.log_file = s.log_file AND e.line_no > s.start_line_no
