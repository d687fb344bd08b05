SELECT patient_id, patient_name, address, date_of_birth,
       y AS birth_year, m AS birth_month, d AS birth_day
FROM good_patient_lines
