WITH later_ballots AS (
    SELECT year_month, doctor_id, diagnosis
    FROM (
        SELECT year_month, doctor_id, diagnosis FROM voting_rows
        UNION ALL SELECT year_month, doctor_id, diagnosis FROM good_diagnosis_lines
    )
    GROUP BY year_month, doctor_id, diagnosis
    QUALIFY row_number() OVER (
        PARTITION BY year_month, doctor_id ORDER BY count(*) DESC, diagnosis
    ) = 1
), later_epidemics AS (
    SELECT year_month, diagnosis FROM later_ballots
    GROUP BY year_month, diagnosis
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY year_month)
)
SELECT year_month, epidemics.diagnosis AS before_diagnosis,
       later_epidemics.diagnosis AS after_diagnosis,
       voters AS doctor_count,
       before_diagnosis IS DISTINCT FROM after_diagnosis AS changed
FROM (SELECT year_month, count(*) AS voters FROM later_ballots GROUP BY ALL)
LEFT JOIN epidemics USING (year_month)
LEFT JOIN later_epidemics USING (year_month)
