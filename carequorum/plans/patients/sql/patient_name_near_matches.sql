WITH named AS (
    SELECT patient_id, real_day, lower(trim(patient_name, ' ')) AS name
    FROM dated_patients
    WHERE name <> ''
), pairs AS (
    SELECT a.patient_id AS patient_id_a, b.patient_id AS patient_id_b,
           string_split(a.name, '') AS letters_a, string_split(b.name, '') AS letters_b,
           list_distinct(letters_a || letters_b) AS alphabet
    FROM named a JOIN named b ON a.real_day = b.real_day AND a.patient_id < b.patient_id
)
-- DuckDB counts edits in bytes, so each pair is first rewritten with one byte per code point.
SELECT patient_id_a, patient_id_b,
       CAST(min(levenshtein(
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '')
       )) AS INTEGER) AS name_distance
FROM pairs
GROUP BY patient_id_a, patient_id_b
HAVING name_distance <= 2
