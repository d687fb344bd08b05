SELECT year_month, count(DISTINCT doctor_id) AS doctor_count,
       count(DISTINCT patient_id) AS patient_count, count(*) AS diagnosis_count
FROM voting_rows
GROUP BY year_month
