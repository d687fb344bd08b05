WITH spellings AS (
    SELECT diagnosis,
           regexp_replace(trim(lower(nfc_normalize(diagnosis)), ' '), ' +', ' ', 'g')
               AS normal_form,
           count(*) AS row_count
    FROM diagnoses
    GROUP BY diagnosis
)
SELECT *,
       first_value(diagnosis) OVER (PARTITION BY normal_form ORDER BY row_count DESC, diagnosis)
           AS preferred_spelling
FROM spellings
WHERE normal_form <> ''
QUALIFY count(*) OVER (PARTITION BY normal_form) > 1
