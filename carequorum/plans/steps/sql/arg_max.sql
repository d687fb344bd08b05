SELECT prescription_id, count(medicine_id) AS medicine_count
FROM prescriptions
GROUP BY prescription_id
ORDER BY medicine_count DESC, prescription_id
LIMIT 1
