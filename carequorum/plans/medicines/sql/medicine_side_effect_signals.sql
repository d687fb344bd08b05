WITH starts AS (
    SELECT patient_id, medicine_id, min(real_day) AS started,
           count(*) OVER (PARTITION BY medicine_id) AS exposed_patients
    FROM real_diagnoses JOIN medicines USING (prescription_id)
    GROUP BY patient_id, medicine_id
), onsets AS (
    SELECT patient_id, diagnosis, min(real_day) AS onset
    FROM real_diagnoses WHERE diagnosis IS NOT NULL GROUP BY ALL
), orders AS (
    SELECT medicine_id, diagnosis, exposed_patients,
           count(*) FILTER (onset - started BETWEEN 1 AND 90) AS patients_after,
           count(*) FILTER (started - onset BETWEEN 1 AND 90) AS patients_before
    FROM starts JOIN onsets USING (patient_id)
    GROUP BY ALL
)
SELECT *, (patients_after - patients_before) / sqrt(patients_after + patients_before) AS z_score
FROM orders
WHERE patients_after >= 3
