WITH RECURSIVE members AS (
    SELECT DISTINCT prescription_id, medicine_id FROM medicines
), total AS (
    SELECT count(DISTINCT prescription_id) AS n FROM members
), contained AS (
    SELECT prescription_id, [medicine_id] AS ids FROM members
    UNION ALL
    SELECT prescription_id, list_append(ids, medicine_id)
    FROM contained JOIN members USING (prescription_id)
    WHERE medicine_id > ids[-1]
    QUALIFY count(*) OVER (
        PARTITION BY ids, medicine_id
    ) >= greatest(5, (SELECT n FROM total) / 1000)
)
SELECT array_to_string(ids, ',') AS medicines, CAST(len(ids) AS INTEGER) AS set_size,
       count(*) AS prescription_count, count(*) / (SELECT n FROM total) AS support
FROM contained
WHERE len(ids) >= 2
GROUP BY ids
