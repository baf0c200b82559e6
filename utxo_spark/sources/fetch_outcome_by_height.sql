-- Per fetched height: obtained, known absent, or to be retried; over the triage of every reply.
SELECT height,
       count(*) AS replies,
       coalesce(bool_or(status = 'ok' AND call = 'getblockhash'), false) AS hash_ok,
       coalesce(bool_or(status = 'ok' AND call IN ('getblock', 'rest_block')), false) AS block_ok,
       coalesce(bool_or(status = 'absent'), false) AS absent,
       CASE WHEN coalesce(bool_or(status = 'ok' AND call IN ('getblock', 'rest_block')), false) THEN 'ok'
            WHEN coalesce(bool_or(status = 'absent'), false) THEN 'absent'
            ELSE 'retry' END AS outcome
FROM triage
GROUP BY height
