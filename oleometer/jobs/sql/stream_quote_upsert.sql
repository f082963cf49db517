-- uses: current_closes
SELECT * FROM current_closes WHERE quote_date >= DATE '2015-01-01'
