SELECT file_name, line_no, arrived_at, line, reason FROM checked WHERE reason IS NOT NULL
