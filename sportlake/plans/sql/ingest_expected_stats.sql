-- uses: read_expected_stats
SELECT *, '2024-01-01T00:00:00' AS ingested_at, 'baseball_savant.leaderboard.batter' AS source
FROM read_expected_stats
WHERE season = (SELECT max(season) FROM leaderboard_csv WHERE role = 'batter')
