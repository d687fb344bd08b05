SELECT problem, record_id, count(*) AS row_count
FROM (
    SELECT 'unknown_patient' AS problem, patient_id AS record_id
    FROM diagnoses ANTI JOIN patients USING (patient_id)
    UNION ALL
    SELECT 'unseen_patient', patient_id FROM patients ANTI JOIN diagnoses USING (patient_id)
    UNION ALL
    SELECT 'unknown_prescription', prescription_id
    FROM diagnoses ANTI JOIN prescriptions USING (prescription_id)
    UNION ALL
    SELECT 'unused_prescription', prescription_id
    FROM prescriptions ANTI JOIN diagnoses USING (prescription_id)
)
WHERE record_id IS NOT NULL
GROUP BY ALL
