WITH delivered AS (
    SELECT DISTINCT ON (patient_id) patient_id, patient_name, address, date_of_birth
    FROM good_patient_lines
    ORDER BY received_at DESC, line_no DESC
), stored AS (
    SELECT DISTINCT ON (patient_id) *
    FROM patients
    ORDER BY patient_name NULLS LAST, address NULLS LAST, date_of_birth NULLS LAST
)
SELECT *, if(patient_id IN (SELECT patient_id FROM stored), 'updated', 'inserted') AS outcome
FROM delivered
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN delivered USING (patient_id)
