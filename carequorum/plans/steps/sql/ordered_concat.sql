SELECT coalesce(string_agg(year_month || ',' || diagnosis, ';' ORDER BY year_month), '') AS value
FROM epidemics
