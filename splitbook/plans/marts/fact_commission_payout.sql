-- uses: commission_summary
SELECT * FROM commission_summary
