SELECT year_month, diag_date, count(*) AS n,
       CAST(sum(count(*)) OVER (PARTITION BY year_month) AS BIGINT) AS month_total
FROM voting_rows
GROUP BY year_month, diag_date
