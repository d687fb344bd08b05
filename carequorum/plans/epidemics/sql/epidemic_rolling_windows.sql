WITH window_ballots AS (
    SELECT real_day + CAST(ahead AS INTEGER) AS window_end, doctor_id, diagnosis
    FROM (SELECT *, unnest(range(28)) AS ahead FROM voting_rows)
    WHERE dayname(window_end) = 'Sunday'
    GROUP BY window_end, doctor_id, diagnosis
    QUALIFY row_number() OVER (
        PARTITION BY window_end, doctor_id ORDER BY count(*) DESC, diagnosis
    ) = 1
)
SELECT window_end, diagnosis, count(*) AS votes,
       CAST(sum(count(*)) OVER (PARTITION BY window_end) AS BIGINT) AS doctor_count
FROM window_ballots
GROUP BY window_end, diagnosis
QUALIFY 2 * votes > doctor_count
