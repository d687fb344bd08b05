WITH days AS (
    SELECT diagnosis, real_day AS alert_date, count(DISTINCT patient_id) AS case_count
    FROM real_diagnoses
    WHERE diagnosis IS NOT NULL
    GROUP BY ALL
)
SELECT today.*, CAST(coalesce(sum(earlier.case_count), 0) AS BIGINT) AS baseline_cases
FROM days today
LEFT JOIN days earlier
    ON earlier.diagnosis = today.diagnosis
        AND today.alert_date - earlier.alert_date BETWEEN 1 AND 28
WHERE today.case_count >= 3
GROUP BY ALL
HAVING 28 * today.case_count > 3 * baseline_cases
