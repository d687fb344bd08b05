WITH line_ballots AS (
    SELECT year_month, f[2] AS doctor, diagnosis
    FROM good_diagnosis_lines
    GROUP BY year_month, doctor, diagnosis
    QUALIFY row_number() OVER (
        PARTITION BY year_month, doctor ORDER BY count(*) DESC, diagnosis
    ) = 1
), line_epidemics AS (
    SELECT year_month, diagnosis FROM line_ballots
    GROUP BY year_month, diagnosis
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY year_month)
), labels(position, label, reading, question) AS (
    VALUES (1, 'q21', 'numeric', 'birth_cohort'),
           (2, 'q22', 'numeric', 'busiest_day'),
           (3, 'q23', 'numeric', 'largest_prescription'),
           (4, 'q31', 'text', 'birth_cohort'),
           (5, 'q32', 'text', 'busiest_day'),
           (6, 'q33', 'text', 'largest_prescription')
), answers AS (
    SELECT position, label,
           if(question = 'birth_cohort', CAST(n AS VARCHAR), coalesce(diag_date, '')) AS value
    FROM labels JOIN raw_answers USING (reading, question)
    UNION ALL
    SELECT 7, 'q4',
        coalesce(string_agg(year_month || ',' || diagnosis, ';' ORDER BY year_month), '')
    FROM line_epidemics
)
SELECT *, '>> [' || label || ': ' || value || ']' AS line FROM answers
