SELECT b.doctor_id,
       count(*) AS months_active,
       count(*) FILTER (b.diagnosis = e.diagnosis) AS months_agreed,
       count(*) FILTER (h.n IS NULL) AS months_missed,
       months_agreed / months_active AS agreement_rate
FROM ballots b
JOIN epidemics e ON e.year_month = b.year_month
LEFT JOIN histograms h
    ON h.year_month = b.year_month AND h.doctor_id = b.doctor_id AND h.diagnosis = e.diagnosis
GROUP BY b.doctor_id
