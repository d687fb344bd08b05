SELECT patient_id, doctor_id, diag_date, diagnosis, prescription_id
FROM dated_diagnoses
WHERE y = 2024
