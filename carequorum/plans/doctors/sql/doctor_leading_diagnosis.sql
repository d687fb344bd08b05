SELECT year_month, doctor_id, ballots.diagnosis, ballots.n AS leading_count,
       CAST(sum(histograms.n) AS BIGINT) AS total_count,
       count(*) FILTER (histograms.n = ballots.n) > 1 AS tied
FROM ballots JOIN histograms USING (year_month, doctor_id)
GROUP BY ALL
