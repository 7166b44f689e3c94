-- uses: qc_report_write
SELECT * EXCLUDE (report_month) FROM qc_report_write WHERE report_month = '2025.10'
