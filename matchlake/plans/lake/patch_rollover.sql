WITH runs AS (
    SELECT run_date, versions[1] AS current_patch,
           lag(versions[1], 1, '14.3.1') OVER (ORDER BY run_date) AS previous_patch
    FROM version_lists WHERE versions[1] IS NOT NULL
), files AS (
    SELECT match_id, upload_date,
           (SELECT min(run_date) FROM runs WHERE current_patch <> previous_patch AND run_date > upload_date) AS purged_on
    FROM (SELECT match_id, timezone('UTC', uploaded_at)::DATE AS upload_date FROM match_files)
)
SELECT *, current_patch <> previous_patch AS rolled_over,
       (SELECT count(*) FROM files WHERE purged_on = run_date) AS files_purged,
       (SELECT count(DISTINCT match_id) FROM files WHERE purged_on = run_date) AS matches_purged,
       (SELECT count(*) FROM files WHERE upload_date <= run_date AND coalesce(purged_on > run_date, true)) AS files_held
FROM runs
