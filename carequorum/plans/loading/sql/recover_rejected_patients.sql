WITH repaired AS (
    SELECT line_no,
           [trim(replace(field, '"', ''), ' ')
            FOR field IN regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1)] AS f
    FROM patient_lines ANTI JOIN good_patient_lines USING (line_no)
    WHERE len(string_split(line, '"')) % 2 = 1
)
SELECT line_no, TRY_CAST(f[1] AS BIGINT) AS patient_id, f[2] AS patient_name, f[3] AS address,
       replace(f[4], '/', '-') AS date_of_birth
FROM repaired
WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]+') AND patient_id IS NOT NULL
  AND regexp_matches(date_of_birth, '^\+?[0-9]+-\+?[0-9]+-\+?[0-9]+(-|$)')
  AND TRY_CAST(split_part(date_of_birth, '-', 1) AS INTEGER) IS NOT NULL
  AND TRY_CAST(split_part(date_of_birth, '-', 2) AS INTEGER) IS NOT NULL
  AND TRY_CAST(split_part(date_of_birth, '-', 3) AS INTEGER) IS NOT NULL
