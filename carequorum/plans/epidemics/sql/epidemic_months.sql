SELECT CAST(row_number() OVER (ORDER BY year_month) AS INTEGER) AS position, * FROM epidemics
