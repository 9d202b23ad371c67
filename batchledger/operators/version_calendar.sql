-- uses:
SELECT state, version, version_rank, start_date, coalesce(end_date, DATE '2025-06-30') AS end_date
FROM rig_versions
