SELECT patient_id, doctor_id, diag_date, diagnosis, prescription_id,
       y AS diag_year, m AS diag_month, d AS diag_day
FROM good_diagnosis_lines
