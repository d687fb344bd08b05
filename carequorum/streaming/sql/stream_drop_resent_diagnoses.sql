SELECT DISTINCT patient_id, doctor_id, diag_date, diagnosis, prescription_id
FROM good_diagnosis_lines
