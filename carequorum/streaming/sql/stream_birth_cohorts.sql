SELECT y AS birth_year, count(*) AS patient_count
FROM (
    SELECT DISTINCT ON (patient_id) y FROM good_patient_lines
    ORDER BY received_at DESC, line_no DESC
)
GROUP BY y
