SELECT year_month, count(DISTINCT doctor_id) AS doctor_count FROM voting_rows GROUP BY year_month
