SELECT patient_id, count(*) AS entry_count,
       string_agg(diag_date || ',' || diagnosis, ';' ORDER BY diag_date, diagnosis) AS history
FROM diagnoses
WHERE diag_date IS NOT NULL AND diagnosis IS NOT NULL
GROUP BY patient_id
