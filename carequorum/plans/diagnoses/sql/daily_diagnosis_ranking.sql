SELECT diag_date, y AS diag_year, count(*) AS diagnosis_count,
       count(*) / sum(count(*)) OVER (PARTITION BY y) AS year_share,
       CAST(row_number() OVER (PARTITION BY y ORDER BY count(*) DESC, diag_date) AS INTEGER)
           AS rank_in_year
FROM dated_diagnoses
GROUP BY diag_date, y
