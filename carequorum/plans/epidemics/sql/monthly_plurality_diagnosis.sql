SELECT year_month,
       list(diagnosis ORDER BY votes DESC, diagnosis)[1] AS diagnosis,
       max(votes) AS votes,
       list(diagnosis ORDER BY votes DESC, diagnosis)[2] AS runner_up,
       coalesce(list(votes ORDER BY votes DESC)[2], 0) AS runner_up_votes,
       doctor_count,
       2 * max(votes) > doctor_count AS is_majority
FROM tallies
GROUP BY year_month, doctor_count
