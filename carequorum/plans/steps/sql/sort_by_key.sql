SELECT year_month, diagnosis, votes, doctor_count AS voters
FROM tallies
ORDER BY year_month, diagnosis
