SELECT diag_date, count(*) AS diagnosis_count FROM diagnoses GROUP BY diag_date
