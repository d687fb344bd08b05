WITH cases AS (
    SELECT DISTINCT patient_id, doctor_id, calendar_day, printf('%04d-%02d', y, m) AS month,
           regexp_replace(trim(lower(nfc_normalize(diagnosis)), ' '), ' +', ' ', 'g') AS cleaned
    FROM voting_rows
    WHERE calendar_day IS NOT NULL AND cleaned <> ''
), clean_ballots AS (
    SELECT month, doctor_id, cleaned FROM cases
    GROUP BY month, doctor_id, cleaned
    QUALIFY row_number() OVER (PARTITION BY month, doctor_id ORDER BY count(*) DESC, cleaned) = 1
)
SELECT month AS year_month, cleaned AS diagnosis, count(*) AS votes,
       CAST(sum(count(*)) OVER (PARTITION BY month) AS BIGINT) AS doctor_count
FROM clean_ballots
GROUP BY month, cleaned
QUALIFY 2 * votes > doctor_count
