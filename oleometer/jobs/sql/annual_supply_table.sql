-- uses: stream_supply_latest
SELECT * EXCLUDE (last_line_id) FROM stream_supply_latest
