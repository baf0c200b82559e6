-- Accept or refuse each index target for coin 'bitcoin', chain 'main', version 1, start height 0.
SELECT target, reason IN ('new', 'ok') AS accepted, reason
FROM (
    SELECT target,
           CASE WHEN stage IS NULL THEN 'new'
                WHEN coin IS DISTINCT FROM 'bitcoin' THEN 'coin'
                WHEN chain IS DISTINCT FROM 'main' THEN 'chain'
                WHEN version IS DISTINCT FROM 1 THEN 'version'
                WHEN start_height IS DISTINCT FROM 0 THEN 'start_height'
                ELSE 'ok' END AS reason
    FROM index_targets
) AS checked
