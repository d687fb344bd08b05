SELECT year_month, doctor_id, diagnosis, n AS diagnosis_count,
       CAST(sum(n) OVER (PARTITION BY year_month, doctor_id) AS BIGINT) AS doctor_total
FROM histograms
