WITH appended AS (
    SELECT patient_id, doctor_id, diag_date, diagnosis, prescription_id FROM good_diagnosis_lines
    EXCEPT SELECT * FROM diagnoses
), everything AS (
    SELECT 'stored' AS kind, diag_date FROM diagnoses
    UNION ALL SELECT 'delivered', diag_date FROM good_diagnosis_lines
    UNION ALL SELECT 'appended', diag_date FROM appended
)
SELECT coalesce(year_month, 'unknown') AS year_month,
       count(*) FILTER (kind = 'stored') AS stored_rows,
       count(*) FILTER (kind = 'delivered') AS delivered_lines,
       count(*) FILTER (kind = 'appended') AS appended_rows,
       stored_rows + appended_rows AS total_rows
FROM everything LEFT JOIN readable_dates ON diag_date = text
GROUP BY 1
