WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY diagnosis) AS holders
    FROM (SELECT DISTINCT patient_id, diagnosis FROM diagnoses WHERE diagnosis IS NOT NULL)
)
SELECT a.diagnosis AS diagnosis_a, b.diagnosis AS diagnosis_b, count(*) AS shared_patients,
       a.holders AS patients_a, b.holders AS patients_b,
       count(*) * (SELECT count(DISTINCT patient_id) FROM members) / (a.holders * b.holders) AS lift
FROM members a JOIN members b ON a.patient_id = b.patient_id AND a.diagnosis < b.diagnosis
GROUP BY a.diagnosis, b.diagnosis, a.holders, b.holders
HAVING shared_patients >= 3
