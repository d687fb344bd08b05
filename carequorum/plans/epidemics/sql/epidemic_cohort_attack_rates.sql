WITH decades AS (
    SELECT patient_id, birth_year // 10 * 10 AS birth_decade FROM birth_years
), cohorts AS (
    SELECT birth_decade, count(*) AS cohort_patients FROM decades GROUP BY ALL
), cases AS (
    SELECT year_month, diagnosis, birth_decade, count(DISTINCT patient_id) AS n
    FROM voting_rows JOIN decades USING (patient_id)
    GROUP BY ALL
)
SELECT year_month, birth_decade, diagnosis, cohort_patients,
       coalesce(n, 0) AS case_patients,
       case_patients / cohort_patients AS attack_rate
FROM (SELECT *, unnest((SELECT list(birth_decade) FROM cohorts)) AS birth_decade FROM epidemics)
JOIN cohorts USING (birth_decade)
LEFT JOIN cases USING (year_month, diagnosis, birth_decade)
