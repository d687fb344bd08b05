SELECT column_name,
       CASE WHEN coalesce(written, '') = '' THEN 'missing'
            WHEN text IS NULL THEN 'unreadable'
            WHEN calendar_day IS NULL THEN 'impossible'
            WHEN real_day IS NULL THEN 'misformatted'
            ELSE 'real' END AS verdict,
       count(*) AS row_count,
       count(DISTINCT written) AS distinct_values,
       min(written) AS smallest_value,
       max(written) AS largest_value
FROM (
    SELECT 'date_of_birth' AS column_name, date_of_birth AS written FROM patients
    UNION ALL SELECT 'diag_date', diag_date FROM diagnoses
)
LEFT JOIN readable_dates ON written = text
GROUP BY ALL
