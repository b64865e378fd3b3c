-- The live snapshot.
-- uses: live_positions
SELECT * EXCLUDE (detail) FROM live_positions
