SELECT diagnoses.*, year_month FROM diagnoses LEFT JOIN readable_dates ON diag_date = text
