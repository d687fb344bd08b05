WITH gaps AS (
    SELECT *,
           real_day - lag(real_day) OVER (
               PARTITION BY patient_id, diagnosis ORDER BY real_day
           ) AS gap
    FROM real_diagnoses
    WHERE diagnosis IS NOT NULL
), numbered AS (
    SELECT *,
           1 + count(*) FILTER (gap > 30) OVER (
               PARTITION BY patient_id, diagnosis ORDER BY real_day
           )
               AS episode
    FROM gaps
)
SELECT patient_id, diagnosis, CAST(episode AS INTEGER) AS episode_no,
       min(real_day) AS start_date, max(real_day) AS end_date,
       count(DISTINCT real_day) AS visit_days, count(DISTINCT doctor_id) AS doctor_count
FROM numbered
GROUP BY ALL
