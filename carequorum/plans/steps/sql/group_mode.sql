SELECT * FROM ballots
