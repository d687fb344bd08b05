WITH given AS (
    SELECT DISTINCT patient_id, real_day, prescription_id, medicine_id
    FROM real_diagnoses JOIN medicines USING (prescription_id)
), windows AS (
    SELECT patient_id, peak_date,
           count(DISTINCT medicine_id) AS medicine_count,
           count(DISTINCT prescription_id) AS prescription_count
    FROM (SELECT DISTINCT patient_id, real_day AS peak_date FROM given)
    JOIN given USING (patient_id)
    WHERE peak_date - real_day BETWEEN 0 AND 29
    GROUP BY ALL
)
SELECT DISTINCT ON (patient_id) * FROM windows
WHERE medicine_count >= 10
ORDER BY medicine_count DESC, peak_date
