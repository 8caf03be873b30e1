-- with: report_projection
SELECT * FROM report_projection
