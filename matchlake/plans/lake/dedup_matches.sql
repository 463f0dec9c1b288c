WITH latest AS (
    SELECT * FROM match_files
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, file_name DESC) = 1
), counted AS (
    SELECT match_id, count(*) AS copies, min(uploaded_at) AS first_uploaded_at FROM match_files GROUP BY match_id
)
SELECT match_id, file_name, uploaded_at, coalesce(len(participants), 0)::INTEGER AS participant_count,
       copies, first_uploaded_at
FROM latest JOIN counted USING (match_id)
