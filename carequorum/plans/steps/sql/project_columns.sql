SELECT prescription_id AS prescription, diag_date AS issued_on FROM diagnoses
