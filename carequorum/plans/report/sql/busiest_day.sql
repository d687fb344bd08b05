SELECT diag_date, count(*) AS diagnosis_count
FROM dated_diagnoses
WHERE y = 2024
GROUP BY diag_date
ORDER BY diagnosis_count DESC, diag_date
LIMIT 1
