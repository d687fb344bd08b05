WITH arrivals AS (
    SELECT year_month, real_day, make_timestamp(epoch_us(received_at)) AS received_utc,
           date_trunc('month', real_day) + INTERVAL 1 MONTH + INTERVAL 3 DAY AS deadline
    FROM good_diagnosis_lines
    WHERE real_day IS NOT NULL
)
SELECT year_month,
       count(*) FILTER (received_utc < deadline) AS on_time_lines,
       count(*) FILTER (received_utc >= deadline) AS late_lines,
       CAST(max(CAST(received_utc AS DATE) - real_day) AS INTEGER) AS max_delay_days
FROM arrivals
GROUP BY year_month
