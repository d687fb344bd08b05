SELECT prescription_id, patient_id, doctor_id, diag_date, y AS diag_year, diagnosis,
       medicine_id, dosage
FROM diagnoses
JOIN prescriptions USING (prescription_id)
LEFT JOIN readable_dates ON diag_date = text
