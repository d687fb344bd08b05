SELECT line_no, prescription_id, medicine_id, dosage FROM good_prescription_lines
