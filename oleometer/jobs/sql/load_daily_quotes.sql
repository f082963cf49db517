-- uses: closes, extract_daily_quotes
SELECT * FROM (SELECT * FROM closes UNION ALL BY NAME SELECT * FROM extract_daily_quotes)
QUALIFY row_number() OVER (PARTITION BY venue_id, quote_date ORDER BY fetch_id DESC NULLS LAST) = 1
