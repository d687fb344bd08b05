SELECT line_no, patient_id, doctor_id, diag_date, diagnosis, prescription_id, y AS diag_year
FROM good_diagnosis_lines
