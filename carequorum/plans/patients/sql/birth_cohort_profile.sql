WITH leaders AS (
    SELECT birth_year, diagnosis AS leading_diagnosis
    FROM birth_years JOIN diagnoses USING (patient_id)
    WHERE diagnosis IS NOT NULL
    GROUP BY birth_year, diagnosis
    QUALIFY row_number() OVER (PARTITION BY birth_year ORDER BY count(*) DESC, diagnosis) = 1
)
SELECT birth_year,
       count(DISTINCT birth_years.patient_id) AS patient_count,
       count(DISTINCT diagnoses.patient_id) AS diagnosed_patients,
       count(diagnoses.patient_id) AS diagnosis_count,
       leading_diagnosis
FROM birth_years
LEFT JOIN diagnoses ON diagnoses.patient_id = birth_years.patient_id
LEFT JOIN leaders USING (birth_year)
GROUP BY ALL
