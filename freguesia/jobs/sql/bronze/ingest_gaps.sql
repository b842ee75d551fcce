WITH runs AS (SELECT DISTINCT source_file, ingest_ts::DATE AS day FROM $ingest_log_read WHERE is_valid)
SELECT runs.source_file, runs.day AS last_run, later.day AS next_run,
       if(next_run IS NULL, floor(((SELECT max(day) FROM runs) - last_run) / 7),
          round((next_run - last_run) / 7) - 1)::INT AS n_missed
FROM runs ASOF LEFT JOIN runs later ON later.source_file = runs.source_file AND runs.day < later.day
WHERE n_missed > 0
