-- uses: download_targets, stale_purge_job
SELECT country, '2025.10' AS report_month, active, threshold, downloaded, downloaded - stale AS fresh
FROM download_targets JOIN stale_purge_job USING (country)
