SELECT line_no, line FROM patient_fields WHERE len(f) = 4
