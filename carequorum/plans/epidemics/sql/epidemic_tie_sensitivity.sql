WITH leaders AS (
    SELECT * FROM histograms QUALIFY n = max(n) OVER (PARTITION BY year_month, doctor_id)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY year_month, doctor_id) AS leader_count,
           count(DISTINCT doctor_id) OVER (PARTITION BY year_month) AS doctor_count
    FROM leaders
)
SELECT year_month, diagnosis,
       count(*) FILTER (leader_count = 1) AS min_votes,
       count(*) AS max_votes,
       doctor_count,
       2 * min_votes > doctor_count AS certain
FROM counted
GROUP BY year_month, diagnosis, doctor_count
HAVING 2 * max_votes > doctor_count
