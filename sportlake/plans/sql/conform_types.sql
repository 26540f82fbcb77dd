-- uses: pitches_clean
SELECT * FROM pitches_clean
