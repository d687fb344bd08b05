-- The terms that the statements in the sql folders build on (DuckDB dialect).
WITH RECURSIVE
patient_fields AS (SELECT *, string_split(line, ',') AS f FROM patient_lines),
prescription_fields AS (SELECT *, string_split(line, ',') AS f FROM prescription_lines),
diagnosis_fields AS (SELECT *, string_split(line, ',') AS f FROM diagnosis_lines),

-- Every readable date text. calendar_day is the day it names, if any; real_day is that day if the
-- text is written exactly yyyy-MM-dd.
readable_dates AS (
    SELECT *,
           CASE WHEN y BETWEEN 1 AND 9999 THEN try(make_date(y, m, d)) END AS calendar_day,
           CASE WHEN text = printf('%04d-%02d-%02d', y, m, d) THEN calendar_day END AS real_day
    FROM (
        SELECT text,
               split_part(text, '-', 1) || '-' || split_part(text, '-', 2) AS year_month,
               TRY_CAST(split_part(text, '-', 1) AS INTEGER) AS y,
               TRY_CAST(split_part(text, '-', 2) AS INTEGER) AS m,
               TRY_CAST(split_part(text, '-', 3) AS INTEGER) AS d
        FROM (
            SELECT diag_date AS text FROM diagnoses
            UNION SELECT date_of_birth FROM patients
            UNION SELECT f[3] FROM diagnosis_fields
            UNION SELECT f[4] FROM patient_fields
        )
        WHERE regexp_matches(text, '^\+?[0-9]+-\+?[0-9]+-\+?[0-9]+(-|$)')
    )
    WHERE y IS NOT NULL AND m IS NOT NULL AND d IS NOT NULL
),
dated_patients AS (SELECT * FROM patients JOIN readable_dates ON date_of_birth = text),
dated_diagnoses AS (SELECT * FROM diagnoses JOIN readable_dates ON diag_date = text),
real_diagnoses AS (SELECT * FROM dated_diagnoses WHERE real_day IS NOT NULL),
birth_years AS (SELECT patient_id, min(y) AS birth_year FROM dated_patients GROUP BY ALL),
medicines AS (SELECT * FROM prescriptions WHERE medicine_id IS NOT NULL),

-- The well-formed lines of the three raw files.
good_patient_lines AS (
    SELECT *, TRY_CAST(f[1] AS BIGINT) AS patient_id,
           f[2] AS patient_name, f[3] AS address, f[4] AS date_of_birth
    FROM patient_fields JOIN readable_dates ON f[4] = text
    WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]+') AND patient_id IS NOT NULL
),
good_prescription_lines AS (
    SELECT *, TRY_CAST(f[1] AS BIGINT) AS prescription_id, TRY_CAST(f[2] AS BIGINT) AS medicine_id,
           f[3] AS dosage
    FROM prescription_fields
    WHERE regexp_matches(line, '^[+-]?[0-9]+,[+-]?[0-9]+,')
      AND prescription_id IS NOT NULL AND medicine_id IS NOT NULL
),
good_diagnosis_lines AS (
    SELECT *, TRY_CAST(f[1] AS BIGINT) AS patient_id, TRY_CAST(f[2] AS BIGINT) AS doctor_id,
           f[3] AS diag_date, f[4] AS diagnosis, TRY_CAST(f[5] AS BIGINT) AS prescription_id
    FROM diagnosis_fields JOIN readable_dates ON f[3] = text
    WHERE regexp_matches(line, '^[+-]?[0-9]+,[+-]?[0-9]+,[^,]*,[^,]*,[+-]?[0-9]+(,|$)')
      AND patient_id IS NOT NULL AND doctor_id IS NOT NULL AND prescription_id IS NOT NULL
),

-- The ids that chains of matching registrations connect.
registrations AS (
    SELECT patient_id, real_day,
           nullif(lower(trim(patient_name, ' ')), '') AS name,
           nullif(lower(trim(address, ' ')), '') AS home
    FROM dated_patients
),
id_links AS (
    SELECT DISTINCT a.patient_id, b.patient_id AS other_id
    FROM registrations a JOIN registrations b USING (real_day)
    WHERE a.name = b.name OR a.home = b.home
),
reached_ids AS (
    SELECT patient_id, patient_id AS other_id FROM patients
    UNION
    SELECT reached_ids.patient_id, id_links.other_id
    FROM reached_ids JOIN id_links ON id_links.patient_id = reached_ids.other_id
),
persons AS (
    SELECT patient_id, min(other_id) AS person_id, count(*) AS id_count
    FROM reached_ids GROUP BY patient_id
),

-- The medicines per date and prescription in 2024.
day_medicine_counts AS (
    SELECT diag_date, prescription_id, count(medicine_id) AS medicine_count
    FROM dated_diagnoses JOIN prescriptions USING (prescription_id)
    WHERE y = 2024
    GROUP BY ALL
),

-- The three standard questions on the stored tables. Rows with a null date stand in for "none".
stored_answers AS (
    SELECT DISTINCT ON (label) *
    FROM (
        SELECT 'q22' AS label, diag_date, count(*) AS row_count
        FROM dated_diagnoses WHERE y = 2024 GROUP BY ALL
        UNION ALL SELECT 'q23', diag_date, medicine_count FROM day_medicine_counts
        UNION ALL SELECT 'q21', NULL, count(*) FROM dated_patients WHERE y = 1999
        UNION ALL VALUES ('q22', NULL, 0), ('q23', NULL, 0)
    )
    ORDER BY row_count DESC, diag_date NULLS LAST
),

-- The same questions on the raw lines, comparing years and ids as numbers and as text.
raw_answers AS (
    SELECT DISTINCT ON (question, reading) *
    FROM (
        SELECT 'busiest_day' AS question, 'numeric' AS reading, diag_date, count(*) AS n
        FROM good_diagnosis_lines WHERE y = 2024 GROUP BY ALL
        UNION ALL
        SELECT 'busiest_day', 'text', diag_date, count(*)
        FROM good_diagnosis_lines WHERE diag_date LIKE '2024-%' GROUP BY ALL
        UNION ALL
        SELECT 'largest_prescription', 'numeric', diag_date, count(*)
        FROM good_diagnosis_lines JOIN good_prescription_lines USING (prescription_id)
        WHERE y = 2024 GROUP BY diag_date, prescription_id
        UNION ALL
        SELECT 'largest_prescription', 'text', diag_date, count(*)
        FROM good_diagnosis_lines visit
        JOIN good_prescription_lines medicine ON visit.f[5] = medicine.f[1]
        WHERE diag_date LIKE '2024-%' GROUP BY diag_date, medicine.f[1]
        UNION ALL
        SELECT 'birth_cohort', 'numeric', NULL, count(*) FROM good_patient_lines WHERE y = 1999
        UNION ALL
        SELECT 'birth_cohort', 'text', NULL, count(*) FROM good_patient_lines
        WHERE date_of_birth LIKE '1999-%'
        UNION ALL
        VALUES ('busiest_day', 'numeric', NULL, 0), ('largest_prescription', 'numeric', NULL, 0),
               ('busiest_day', 'text', NULL, 0), ('largest_prescription', 'text', NULL, 0)
    )
    ORDER BY n DESC, diag_date NULLS LAST
),

-- The doctors' monthly vote.
voting_rows AS (
    SELECT * FROM dated_diagnoses WHERE doctor_id IS NOT NULL AND diagnosis IS NOT NULL
),
histograms AS (
    SELECT year_month, doctor_id, diagnosis, count(*) AS n FROM voting_rows GROUP BY ALL
),
ballots AS (
    SELECT * FROM histograms
    QUALIFY row_number() OVER (PARTITION BY year_month, doctor_id ORDER BY n DESC, diagnosis) = 1
),
tallies AS (
    SELECT *
    FROM (SELECT year_month, diagnosis, count(*) AS votes FROM ballots GROUP BY ALL)
    JOIN (
        SELECT year_month, count(DISTINCT doctor_id) AS doctor_count FROM voting_rows GROUP BY ALL
    )
    USING (year_month)
),
epidemics AS (SELECT * FROM tallies WHERE 2 * votes > doctor_count)
