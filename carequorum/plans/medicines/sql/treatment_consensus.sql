WITH favourites AS (
    SELECT diagnosis, doctor_id, medicine_id
    FROM diagnoses JOIN medicines USING (prescription_id)
    WHERE diagnosis IS NOT NULL AND doctor_id IS NOT NULL
    GROUP BY diagnosis, doctor_id, medicine_id
    QUALIFY row_number() OVER (
        PARTITION BY diagnosis, doctor_id ORDER BY count(*) DESC, medicine_id
    ) = 1
)
SELECT diagnosis, medicine_id, count(*) AS votes,
       CAST(sum(count(*)) OVER (PARTITION BY diagnosis) AS BIGINT) AS doctor_count,
       2 * votes > doctor_count AS is_majority
FROM favourites
GROUP BY diagnosis, medicine_id
QUALIFY row_number() OVER (PARTITION BY diagnosis ORDER BY count(*) DESC, medicine_id) = 1
