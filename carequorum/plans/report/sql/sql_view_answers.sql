SELECT * FROM stored_answers
