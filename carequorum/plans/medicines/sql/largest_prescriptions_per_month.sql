SELECT year_month,
       CAST(row_number() OVER (
           PARTITION BY year_month ORDER BY count(DISTINCT medicine_id) DESC, prescription_id
       ) AS INTEGER) AS size_rank,
       prescription_id,
       count(DISTINCT medicine_id) AS distinct_medicines,
       min(diag_date) AS first_date,
       count(DISTINCT patient_id) AS patient_count
FROM dated_diagnoses JOIN medicines USING (prescription_id)
GROUP BY year_month, prescription_id
QUALIFY size_rank <= 10
