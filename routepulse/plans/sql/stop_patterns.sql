-- The bus patterns of the day.
-- uses: running_patterns
SELECT * EXCLUDE (service_date) FROM running_patterns
