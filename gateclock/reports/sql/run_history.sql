SELECT
    run_id, run_type, run_status, failed_task, started_at,
    date_sub('second', started_at, ended_at) AS duration_seconds,
    (SELECT count() FROM raw_flights WHERE raw_flights.run_id = load_runs.run_id) AS rows_loaded,
    row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS sort_rank
FROM load_runs
