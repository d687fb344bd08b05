SELECT question,
       numbers.diag_date AS numeric_date, numbers.n AS numeric_count,
       texts.diag_date AS text_date, texts.n AS text_count,
       numbers.diag_date IS NOT DISTINCT FROM texts.diag_date AND numbers.n = texts.n AS agrees
FROM raw_answers numbers JOIN raw_answers texts USING (question)
WHERE numbers.reading = 'numeric' AND texts.reading = 'text'
