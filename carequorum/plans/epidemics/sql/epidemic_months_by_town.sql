WITH towns AS (
    SELECT patient_id, min(lower(string_split(trim(address, ' '), ' ')[-1])) AS town
    FROM patients
    WHERE trim(address, ' ') <> ''
    GROUP BY patient_id
), town_ballots AS (
    SELECT town, year_month, doctor_id, diagnosis
    FROM voting_rows JOIN towns USING (patient_id)
    GROUP BY town, year_month, doctor_id, diagnosis
    QUALIFY row_number() OVER (
        PARTITION BY town, year_month, doctor_id ORDER BY count(*) DESC, diagnosis
    ) = 1
)
SELECT town, year_month, diagnosis, count(*) AS votes,
       CAST(sum(count(*)) OVER (PARTITION BY town, year_month) AS BIGINT) AS doctor_count
FROM town_ballots
GROUP BY town, year_month, diagnosis
QUALIFY 2 * votes > doctor_count
