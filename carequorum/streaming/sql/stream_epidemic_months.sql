SELECT * FROM epidemics
