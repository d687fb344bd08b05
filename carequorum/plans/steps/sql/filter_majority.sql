SELECT year_month, diagnosis, votes, doctor_count AS voters FROM epidemics
