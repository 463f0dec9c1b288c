WITH players AS (
    SELECT * REPLACE (league_points::BIGINT AS league_points) FROM ladder_entries WHERE league_points IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, region_code, summoner_id ORDER BY league, league_points DESC
    ) = 1
)
SELECT snapshot_date, region_code, league, count(*) AS players, avg(league_points) AS avg_points,
       min(league_points) AS cutoff_points, quantile_disc(league_points, 0.5) AS median_points,
       max(league_points) AS top_points,
       min(league_points) - lag(min(league_points)) OVER (
           PARTITION BY region_code, league ORDER BY snapshot_date
       ) AS cutoff_change
FROM players GROUP BY snapshot_date, region_code, league
