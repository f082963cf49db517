-- Reading the export back loses nothing.
-- uses: all_spreads
SELECT * FROM all_spreads
