-- Latest reading per node (read_at, then reading_id) and the highest height safe to index.
SELECT node, read_at, tip_height, tip_hash,
       CASE WHEN tip_height >= 3 THEN tip_height - 3 END AS stable_height
FROM (
    SELECT *, row_number() OVER (PARTITION BY node ORDER BY read_at DESC, reading_id DESC) AS rn
    FROM tip_readings
) AS latest
WHERE rn = 1
