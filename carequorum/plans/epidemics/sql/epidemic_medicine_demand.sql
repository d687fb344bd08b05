SELECT year_month,
       CAST(row_number() OVER (
           PARTITION BY year_month ORDER BY count(*) DESC, medicine_id
       ) AS INTEGER)
           AS demand_rank,
       diagnosis, medicine_id,
       count(*) AS medicine_rows,
       count(DISTINCT patient_id) AS patient_count
FROM voting_rows
JOIN epidemics USING (year_month, diagnosis)
JOIN medicines USING (prescription_id)
GROUP BY year_month, diagnosis, medicine_id
QUALIFY demand_rank <= 5
