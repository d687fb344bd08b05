SELECT count(*) AS patient_count FROM dated_patients WHERE y = 1999
