-- uses: fact_of_all_years
SELECT * EXCLUDE (reporting_year) FROM fact_of_all_years WHERE reporting_year = 2026
