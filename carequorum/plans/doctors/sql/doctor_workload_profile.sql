WITH days AS (
    SELECT doctor_id, y, real_day, count(*) AS n FROM real_diagnoses GROUP BY ALL
), years AS (
    SELECT doctor_id, y, count(*) AS diagnosis_count, count(DISTINCT patient_id) AS patient_count
    FROM real_diagnoses GROUP BY ALL
)
SELECT doctor_id, y AS diag_year, diagnosis_count, patient_count,
       count(*) AS active_days,
       first(real_day ORDER BY n DESC, real_day) AS busiest_date,
       max(n) AS busiest_count,
       median(n) AS median_daily_count
FROM years JOIN days USING (doctor_id, y)
GROUP BY ALL
