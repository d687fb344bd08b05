SELECT y AS diag_year,
       CAST(row_number() OVER (PARTITION BY y ORDER BY count(*) DESC, diag_date) AS INTEGER)
           AS day_rank,
       diag_date, count(*) AS diagnosis_count
FROM dated_diagnoses
GROUP BY y, diag_date
QUALIFY day_rank <= 10
