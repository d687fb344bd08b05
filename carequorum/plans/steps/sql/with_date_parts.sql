SELECT patients.*, y AS birth_year, m AS birth_month, d AS birth_day
FROM patients LEFT JOIN readable_dates ON date_of_birth = text
