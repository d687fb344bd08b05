SELECT CAST(row_number() OVER (ORDER BY label) AS INTEGER) AS position, label,
       if(label = 'q21', CAST(row_count AS VARCHAR), coalesce(diag_date, '')) AS value,
       '>> [' || label || ': ' || value || ']' AS line
FROM stored_answers
