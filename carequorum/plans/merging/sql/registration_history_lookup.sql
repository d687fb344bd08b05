WITH states AS (
    (SELECT DISTINCT ON (patient_id, received_at)
            patient_id, received_at AS valid_from, patient_name, address, date_of_birth
     FROM good_patient_lines ORDER BY line_no DESC)
    UNION ALL
    (SELECT DISTINCT ON (patient_id) patient_id, NULL, patient_name, address, date_of_birth
     FROM patients ORDER BY patient_name NULLS LAST, address NULLS LAST, date_of_birth NULLS LAST)
), changes AS (
    SELECT * FROM states
    QUALIFY [patient_name, address, date_of_birth] IS DISTINCT FROM
            lag([patient_name, address, date_of_birth])
                OVER (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST)
), versions AS (
    SELECT *, CAST(count(valid_from) OVER history AS INTEGER) AS version_no,
           lead(valid_from) OVER history AS valid_to
    FROM changes
    WINDOW history AS (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST)
)
SELECT line_no, visit.patient_id, version_no, valid_from, valid_to,
       patient_name, address, date_of_birth
FROM good_diagnosis_lines visit
LEFT JOIN versions
  ON visit.patient_id = versions.patient_id
 AND coalesce(valid_from <= received_at, true) AND coalesce(received_at < valid_to, true)
