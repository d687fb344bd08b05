SELECT diag_date, prescription_id, diagnosis_rows, medicine_count, distinct_medicines
FROM day_medicine_counts
JOIN (SELECT diag_date, prescription_id, count(*) AS diagnosis_rows FROM diagnoses GROUP BY ALL)
USING (diag_date, prescription_id)
JOIN (
    SELECT prescription_id, count(DISTINCT medicine_id) AS distinct_medicines
    FROM prescriptions GROUP BY ALL
) USING (prescription_id)
