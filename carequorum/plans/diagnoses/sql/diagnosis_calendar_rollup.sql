WITH totals AS (
    SELECT diagnosis, y, m, count(*) AS diagnosis_count, count(DISTINCT patient_id) AS patient_count
    FROM real_diagnoses
    WHERE diagnosis IS NOT NULL
    GROUP BY diagnosis, ROLLUP (y, m)
)
SELECT this.diagnosis,
       coalesce(printf('%04d-%02d', this.y, this.m), printf('%04d', this.y), 'all') AS period,
       this.diagnosis_count, this.patient_count,
       CASE WHEN this.y IS NOT NULL THEN coalesce(prior.diagnosis_count, 0) END AS prior_year_count
FROM totals this
LEFT JOIN totals prior
    ON prior.diagnosis = this.diagnosis AND prior.y = this.y - 1
    AND prior.m IS NOT DISTINCT FROM this.m
