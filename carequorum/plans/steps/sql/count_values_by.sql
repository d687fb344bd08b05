SELECT prescription_id, count(medicine_id) AS medicine_count FROM prescriptions GROUP BY ALL
