SELECT line_no, line FROM patient_fields WHERE regexp_full_match(f[1], '[0-9]+')
