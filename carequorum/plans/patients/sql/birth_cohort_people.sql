SELECT y AS birth_year, count(*) AS record_count, count(DISTINCT patient_id) AS id_count,
       count(DISTINCT person_id) AS person_count
FROM dated_patients JOIN persons USING (patient_id)
GROUP BY y
