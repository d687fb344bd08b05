SELECT *, votes / doctor_count AS vote_share FROM tallies
