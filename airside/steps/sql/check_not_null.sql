-- uses: table_scan AS current_rows, quality_report
SELECT * FROM quality_report WHERE check_name = 'not_null'
