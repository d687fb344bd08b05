WITH rejected AS (
    SELECT 'patients' AS file_name, line_no, line, f, len(f) = 4 AS has_fields,
           [f[1]] AS ids, '[0-9]+' AS id_pattern
    FROM patient_fields ANTI JOIN good_patient_lines USING (line_no)
    UNION ALL
    SELECT 'prescriptions', line_no, line, f, len(f) >= 3, [f[1], f[2]], '[+-]?[0-9]+'
    FROM prescription_fields ANTI JOIN good_prescription_lines USING (line_no)
    UNION ALL
    SELECT 'diagnoses', line_no, line, f, len(f) >= 5, [f[1], f[2], f[5]], '[+-]?[0-9]+'
    FROM diagnosis_fields ANTI JOIN good_diagnosis_lines USING (line_no)
)
SELECT file_name, line_no,
       CASE WHEN line = '' THEN 'blank'
            WHEN NOT has_fields THEN 'field_count'
            WHEN NOT list_bool_and([
                regexp_full_match(id, id_pattern) AND TRY_CAST(id AS BIGINT) IS NOT NULL
                FOR id IN ids
            ]) THEN 'bad_id'
            ELSE 'bad_date' END AS reason,
       CAST(len(f) AS INTEGER) AS field_count,
       line
FROM rejected
