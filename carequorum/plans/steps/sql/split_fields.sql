SELECT line_no, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS position, unnest(f) AS field
FROM patient_fields
