SELECT DISTINCT ON (year_month) year_month, diagnosis, votes, doctor_count AS voters
FROM tallies
ORDER BY votes DESC, diagnosis
