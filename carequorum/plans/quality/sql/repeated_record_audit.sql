WITH natural_keys AS (
    SELECT 'patients' AS table_name, sum(n) AS total, count(*) AS versions, max(n) AS copies
    FROM (SELECT *, count(*) AS n FROM patients GROUP BY ALL)
    GROUP BY patient_id
    UNION ALL
    SELECT 'prescriptions', sum(n), count(*), max(n)
    FROM (SELECT *, count(*) AS n FROM prescriptions GROUP BY ALL)
    GROUP BY prescription_id, medicine_id
    UNION ALL
    SELECT 'diagnoses', sum(n), count(*), max(n)
    FROM (SELECT *, count(*) AS n FROM diagnoses GROUP BY ALL)
    GROUP BY patient_id, doctor_id, diag_date, diagnosis
)
SELECT table_name,
       CAST(coalesce(sum(total), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(versions), 0) AS BIGINT) AS distinct_rows,
       count(versions) AS distinct_keys,
       count(*) FILTER (versions > 1) AS conflicting_keys,
       coalesce(max(copies), 0) AS max_copies
FROM (VALUES ('patients'), ('prescriptions'), ('diagnoses')) names(table_name)
LEFT JOIN natural_keys USING (table_name)
GROUP BY table_name
