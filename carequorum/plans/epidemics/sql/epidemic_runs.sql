WITH cases AS (
    SELECT date_trunc('month', real_day) AS month, year_month, doctor_id, diagnosis
    FROM voting_rows WHERE real_day IS NOT NULL
), real_ballots AS (
    SELECT month, doctor_id, diagnosis FROM cases
    GROUP BY month, doctor_id, diagnosis
    QUALIFY row_number() OVER (PARTITION BY month, doctor_id ORDER BY count(*) DESC, diagnosis) = 1
), winners AS (
    SELECT month, diagnosis FROM real_ballots
    GROUP BY month, diagnosis
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY month)
), runs AS (
    SELECT this.*, count(*) FILTER (prior.month IS NULL) OVER (ORDER BY this.month) AS run
    FROM winners this
    LEFT JOIN winners prior
        ON prior.diagnosis = this.diagnosis AND prior.month + INTERVAL 1 MONTH = this.month
), sizes AS (
    SELECT run, year_month, diagnosis, count(*) AS n
    FROM runs JOIN cases USING (month, diagnosis)
    GROUP BY ALL
)
SELECT min(year_month) AS first_month, max(year_month) AS last_month, diagnosis,
       CAST(count(*) AS INTEGER) AS month_count,
       CAST(sum(n) AS BIGINT) AS case_count,
       first(year_month ORDER BY n DESC, year_month) AS peak_month
FROM sizes
GROUP BY run, diagnosis
