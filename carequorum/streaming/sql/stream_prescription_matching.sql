SELECT visit.line_no AS diagnosis_line_no, medicine.line_no AS prescription_line_no,
       prescription_id, patient_id, diag_date, medicine_id
FROM good_diagnosis_lines visit JOIN good_prescription_lines medicine USING (prescription_id)
WHERE abs(epoch_us(visit.received_at) - epoch_us(medicine.received_at)) <= 168 * 3600000000
