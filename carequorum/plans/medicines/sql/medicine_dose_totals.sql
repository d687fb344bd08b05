WITH doses AS (
    SELECT prescription_id, medicine_id,
           regexp_extract(
               trim(dosage, ' '), '^([0-9]+(?:\.[0-9]+)?) *([mM][cC]?[gG]|[gG])(?:$|[ /])',
               ['amount', 'unit']
           ) AS mass,
           TRY_CAST(mass['amount'] AS DOUBLE)
               * CASE lower(mass['unit']) WHEN 'g' THEN 1000 WHEN 'mg' THEN 1
                   WHEN 'mcg' THEN 0.001 END
               AS mg
    FROM medicines
)
SELECT medicine_id, y AS diag_year,
       count(*) AS medicine_rows, count(mg) AS measured_rows, sum(mg) AS total_mg
FROM (SELECT DISTINCT patient_id, diag_date, y, prescription_id FROM dated_diagnoses)
JOIN doses USING (prescription_id)
GROUP BY ALL
