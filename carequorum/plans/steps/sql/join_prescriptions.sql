SELECT prescription_id, patient_id, doctor_id, diag_date, diagnosis, medicine_id, dosage
FROM diagnoses JOIN prescriptions USING (prescription_id)
