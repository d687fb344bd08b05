SELECT doctor_id, count(*) AS diagnosis_count, count(prescription_id) AS prescribed_count
FROM diagnoses
GROUP BY doctor_id
