SELECT d.file_name, max(d.arrived_at) AS arrived_at,
       count(*) FILTER (WHERE d.line_no <> 1 AND d.line <> '') AS dataLines,
       count(c.line_no) FILTER (WHERE c.reason IS NULL) AS wellFormed,
       CAST((SELECT a FROM anchor) + (CAST(max(d.arrived_at) AS DATE) - DATE '2018-01-01') AS BIGINT) AS arrivalKey,
       CAST((SELECT a FROM anchor) + (CAST(max(d.arrived_at) AS DATE) - DATE '2018-01-01')
            - min(c.dateId) FILTER (WHERE c.reason IS NULL) AS BIGINT) AS maxLagDays
FROM sales_drops d
LEFT JOIN checked c ON c.file_name = d.file_name AND c.line_no = d.line_no
GROUP BY d.file_name
