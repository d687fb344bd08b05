SELECT count(*) AS patient_count FROM patients
