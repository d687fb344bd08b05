SELECT diag_date, count(*) AS diagnosis_count
FROM diagnoses
WHERE diag_date IS NOT NULL
GROUP BY diag_date
ORDER BY diagnosis_count DESC, diag_date
LIMIT 10
