-- uses: gold_refresh
SELECT * FROM gold_refresh WHERE season IS NULL OR season IN (2025, 2026)
