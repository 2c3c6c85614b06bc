"""DuckDB reference queries for the backup jobs."""

FULL_SNAPSHOT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, row_count, row_count - filled AS null_count
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {table})
          ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled)
    """
    for table in (
        "raw_listings",
        "model_states",
        "model_cities",
        "model_house_types",
        "model_properties",
        "model_details",
    )
)

BACKUP_HISTORY = """
SELECT backup_set_id, generate_subscripts(devices, 1)::INT AS device_no, started_at, finished_at,
       CASE lower(type_code) WHEN 'd' THEN 'Full' WHEN 'i' THEN 'Differential' ELSE 'Other' END AS backup_type,
       database_name, unnest(devices) AS device, file_position, set_name, description
FROM backup_sets WHERE lower(database_name) = 'listings_db' ORDER BY started_at DESC NULLS LAST
"""

EXPIRED_SNAPSHOTS = """
SELECT backup_set_id, database_name, finished_at,
       (date_diff('microsecond', finished_at, TIMESTAMP '2025-01-01') // 86400000000)::INT AS age_days, devices
FROM backup_sets WHERE type_code IN ('I', 'i') AND finished_at + INTERVAL 30 DAY < TIMESTAMP '2025-01-01'
"""

RESTORE_CHAINS = """
WITH sets AS (
    SELECT *, lower(database_name) AS database_key FROM backup_sets
    WHERE database_name NOTNULL AND started_at NOTNULL AND finished_at NOTNULL
)
SELECT d.backup_set_id, d.database_key, d.started_at, f.backup_set_id AS full_set_id, f.finished_at AS full_finished_at
FROM (SELECT * FROM sets WHERE lower(type_code) = 'i') d
LEFT JOIN (SELECT * FROM sets WHERE lower(type_code) = 'd') f
     ON f.database_key = d.database_key AND f.finished_at <= d.started_at
QUALIFY row_number() OVER (PARTITION BY d.backup_set_id ORDER BY f.finished_at DESC, f.backup_set_id DESC) = 1
"""

JOB_HISTORY = """
SELECT run_id, job_id, job_name, run_date, run_time,
       CASE run_status WHEN 0 THEN 'Failed' WHEN 1 THEN 'Succeeded' WHEN 2 THEN 'Retry' WHEN 3 THEN 'Canceled'
                       WHEN 4 THEN 'In Progress' END AS job_status,
       message
FROM job_runs WHERE lower(job_name) = 'weekly differential backup' ORDER BY run_date DESC, run_time DESC
"""

MISSED_BACKUP_WEEKS = """
WITH dated AS (
    SELECT job_id, run_status, date_trunc('week', try_strptime(run_date::VARCHAR, '%Y%m%d'))::DATE AS week_start
    FROM job_runs WHERE lower(job_name) = 'weekly differential backup' AND run_date BETWEEN 10000000 AND 99999999
), due AS (
    SELECT job_id, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM dated GROUP BY job_id
)
SELECT job_id, week_start, count(run_status) AS runs, count(*) FILTER (WHERE run_status = 0) AS failed_runs
FROM due LEFT JOIN dated USING (job_id, week_start)
GROUP BY job_id, week_start HAVING count(*) FILTER (WHERE run_status = 1) = 0
"""

RUNNING_BACKUPS = """
SELECT DISTINCT request_id, session_id, command, database_name, progress.start_time, progress.percent_complete,
       progress.estimated_completion_time, progress.total_elapsed_time
FROM activity_log WHERE command ILIKE 'backup%' AND database_name IS NOT NULL
"""
