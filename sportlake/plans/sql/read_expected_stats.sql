-- uses: expected_stats_lines
SELECT * EXCLUDE (role) FROM expected_stats_lines WHERE role = 'batter'
