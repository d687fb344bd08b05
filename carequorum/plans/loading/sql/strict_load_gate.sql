WITH judged AS (
    SELECT 'patients' AS file_name, line_no,
           CASE WHEN line_no IN (SELECT line_no FROM good_patient_lines) THEN 'well-formed'
                WHEN len(f) <> 4 OR NOT regexp_full_match(f[1], '[0-9]+') THEN 'dropped'
                ELSE 'fatal' END AS kind
    FROM patient_fields
    UNION ALL
    SELECT 'prescriptions', line_no,
           if(line_no IN (SELECT line_no FROM good_prescription_lines), 'well-formed', 'fatal')
    FROM prescription_lines
    UNION ALL
    SELECT 'diagnoses', line_no,
           if(line_no IN (SELECT line_no FROM good_diagnosis_lines), 'well-formed', 'fatal')
    FROM diagnosis_lines
)
SELECT file_name,
       count(line_no) AS line_count,
       count(*) FILTER (kind = 'well-formed') AS well_formed_lines,
       count(*) FILTER (kind = 'dropped') AS dropped_lines,
       count(*) FILTER (kind = 'fatal') AS fatal_lines,
       min(line_no) FILTER (kind = 'fatal') AS first_fatal_line_no,
       fatal_lines = 0 AS passed
FROM (VALUES ('patients'), ('prescriptions'), ('diagnoses')) files(file_name)
LEFT JOIN judged USING (file_name)
GROUP BY file_name
