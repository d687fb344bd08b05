SELECT year_month, count(*) AS doctor_count,
       CAST(sum(entries) AS BIGINT) AS entry_count,
       CAST(sum(total) AS BIGINT) AS diagnosis_count,
       max(entries) AS widest_histogram
FROM (
    SELECT year_month, doctor_id, count(*) AS entries, sum(n) AS total FROM histograms GROUP BY ALL
)
GROUP BY year_month
