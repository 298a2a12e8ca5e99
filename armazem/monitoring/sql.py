"""The monitoring reports restated in plain DuckDB SQL. The tests compare the two."""

from armazem.sources.sql import CALL_CTES, METADATA_CTES

LATEST_RUNS = """
SELECT job_name,
       (row_number() OVER (PARTITION BY job_name ORDER BY started_on DESC, run_id DESC))::INT AS rank_no,
       run_id, started_on, run_state,
       date_diff('microsecond', started_on, completed_on) / 1e6 AS execution_seconds
FROM job_runs QUALIFY rank_no <= 5"""

SLOW_RUNS = """
SELECT run_id, job_name, started_on, run_state,
       date_diff('microsecond', started_on, coalesce(completed_on, '2026-01-01')) / 1e6 AS elapsed_seconds,
       completed_on IS NULL AS unfinished
FROM job_runs WHERE elapsed_seconds > 1800"""

FAILURES_WITH_RECOVERY = """
SELECT failure.run_id, failure.job_name, failure.started_on, failure.run_state, failure.error_message,
       success.run_id AS recovery_run_id, success.started_on AS recovery_started_on
FROM (FROM job_runs WHERE run_state IN ('FAILED', 'STOPPED', 'ERROR')) failure
ASOF LEFT JOIN (
    SELECT job_name, started_on, min(run_id) AS run_id FROM job_runs WHERE run_state = 'SUCCEEDED' GROUP BY ALL
) success ON success.job_name = failure.job_name AND success.started_on > failure.started_on"""

DAILY_USAGE = """
SELECT job_name, started_on::DATE AS run_day, count(*) AS runs,
       count(*) FILTER (run_state = 'SUCCEEDED') AS succeeded, avg(duration) AS mean_seconds,
       max(duration) AS max_seconds, sum(duration / 3600 * workers) AS worker_hours
FROM (SELECT *, CASE WHEN completed_on >= started_on
                     THEN date_diff('microsecond', started_on, completed_on) / 1e6 END AS duration
      FROM job_runs)
GROUP BY job_name, run_day"""

SCHEDULE_GAPS = """
SELECT job_name, slot + INTERVAL 2 HOUR AS first_missed_at,
       lead(slot) OVER (PARTITION BY job_name ORDER BY slot) AS resumed_at,
       date_diff('hour', first_missed_at, coalesce(resumed_at, TIMESTAMP '2026-01-01')) // 2 AS missed_runs
FROM (SELECT DISTINCT job_name, time_bucket(INTERVAL 2 HOUR, started_on) AS slot
      FROM job_runs WHERE previous_run_id IS NULL)
QUALIFY missed_runs > 0"""

ERROR_CAUSES = r"""
SELECT regexp_replace(regexp_split_to_array(error_message, '[\r\n]')[1], '\d+', '#', 'g') AS cause,
       count(*) AS runs, count(DISTINCT job_name) AS jobs,
       min(started_on) AS first_seen, max(started_on) AS last_seen
FROM job_runs WHERE error_message IS NOT NULL GROUP BY cause"""

RAW_GROWTH = """
SELECT source, uploaded_at::DATE AS upload_day, count(*) AS files, sum(strlen(file_text))::BIGINT AS bytes,
       max(strlen(file_text)) AS largest_bytes,
       (sum(bytes) OVER (PARTITION BY source ORDER BY upload_day))::BIGINT AS stored_bytes
FROM (SELECT 'vendas' AS source, * FROM vendas_files
      UNION ALL SELECT 'clientes', * FROM clientes_files
      UNION ALL SELECT 'api_cep', * FROM cep_files)
GROUP BY source, upload_day"""

RETRY_CHAINS = """
WITH RECURSIVE retries AS (
    SELECT run.run_id, parent.run_id AS parent_id FROM job_runs run
    JOIN job_runs parent ON parent.run_id = run.previous_run_id AND parent.started_on < run.started_on),
attempts AS (
    SELECT run_id, run_id AS first_run_id, 1 AS attempt_no FROM job_runs ANTI JOIN retries USING (run_id)
    UNION ALL
    SELECT retries.run_id, first_run_id, attempt_no + 1 FROM attempts JOIN retries ON parent_id = attempts.run_id)
SELECT attempts.*, count(*) OVER chain AS chain_runs,
       bool_or(run_state = 'SUCCEEDED') OVER chain AS chain_succeeded
FROM attempts JOIN job_runs USING (run_id) WINDOW chain AS (PARTITION BY first_run_id)"""

LATEST_METADATA = (
    "SELECT * FROM run_metadata ORDER BY execution_time DESC, job_name LIMIT 10"
)

VOLUME_ANOMALIES = f"""
WITH {METADATA_CTES}
SELECT *, quantile_disc(record_count, 0.5) OVER recent AS usual_count,
       CASE WHEN record_count::HUGEINT * 2 < usual_count THEN 'drop'
            WHEN record_count > usual_count::HUGEINT * 2 THEN 'jump' END AS direction
FROM (SELECT job_name, execution_time, unnest(['vendas', 'clientes', 'api_cep']) AS source,
             unnest([vendas_count, clientes_count, cep_count]) AS record_count
      FROM entries)
WINDOW recent AS (
    PARTITION BY job_name, source ORDER BY execution_time ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 5 AND direction IS NOT NULL"""

RECONCILIATION_FINDINGS = f"""
WITH {METADATA_CTES}
SELECT CASE WHEN run_id IS NULL THEN 'unknown_run'
            WHEN execution_time IS NULL AND run_state = 'SUCCEEDED' THEN 'missing_metadata'
            WHEN execution_time IS NOT NULL AND run_state NOT IN ('SUCCEEDED', 'RUNNING') THEN 'false_success'
       END AS finding,
       coalesce(run.job_name, entries.job_name) AS job_name, run_id, run_state, execution_time
FROM job_runs run FULL JOIN entries ON run.job_name = entries.job_name
    AND written >= started_on AND written <= coalesce(completed_on, 'infinity')
WHERE finding IS NOT NULL"""

HOURLY_CALLS = f"""
WITH {CALL_CTES}
SELECT fetcher, date_trunc('hour', called_at) AS hour_start, count(*) AS calls,
       count(*) FILTER (failed) AS failures, count(*) FILTER (status IS NULL) AS unanswered,
       failures / count(*) AS failure_rate
FROM calls GROUP BY fetcher, hour_start"""

FAILURE_BURSTS = f"""
WITH {CALL_CTES}
SELECT fetcher, time_bucket(INTERVAL 5 MINUTE, called_at) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, count(*) FILTER (failed) AS failures, count(*) AS calls
FROM calls GROUP BY fetcher, window_start HAVING failures > 3"""

UNRESOLVED_FAILURES = f"""
WITH {CALL_CTES}
SELECT url, count(*) AS open_failures, min(called_at) AS first_failed_at, max(called_at) AS last_failed_at,
       last(status ORDER BY called_at, request_id) AS last_status
FROM (FROM calls QUALIFY bool_and(failed) OVER (PARTITION BY url ORDER BY called_at DESC, request_id DESC))
GROUP BY url"""
