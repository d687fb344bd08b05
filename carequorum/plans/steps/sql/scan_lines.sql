SELECT line FROM patient_lines
