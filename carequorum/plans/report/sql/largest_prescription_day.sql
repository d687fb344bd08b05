SELECT * FROM day_medicine_counts ORDER BY medicine_count DESC, diag_date, prescription_id LIMIT 1
