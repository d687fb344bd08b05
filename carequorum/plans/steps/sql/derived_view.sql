SELECT * FROM day_medicine_counts
