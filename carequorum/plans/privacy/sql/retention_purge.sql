WITH expired AS (
    SELECT patient_id
    FROM diagnoses LEFT JOIN readable_dates ON diag_date = text
    GROUP BY patient_id
    HAVING count(*) = count(*) FILTER (real_day < DATE '2023-01-01')
), unused AS (
    SELECT prescription_id FROM diagnoses SEMI JOIN expired USING (patient_id)
    EXCEPT
    SELECT prescription_id FROM diagnoses ANTI JOIN expired USING (patient_id)
), erased AS (
    SELECT 'patients' AS table_name, patient_id AS record_id
    FROM patients SEMI JOIN expired USING (patient_id)
    UNION ALL
    SELECT 'diagnoses', patient_id FROM diagnoses SEMI JOIN expired USING (patient_id)
    UNION ALL
    SELECT 'prescriptions', prescription_id
    FROM prescriptions SEMI JOIN unused USING (prescription_id)
)
SELECT table_name, record_id, count(*) AS erased_rows FROM erased GROUP BY ALL
