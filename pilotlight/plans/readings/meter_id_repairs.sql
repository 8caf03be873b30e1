-- with: topic_readings
WITH ids AS (
    SELECT num_pce, count(msg_id) AS record_count, count(*) > count(msg_id) AS is_loaded,
           regexp_extract(translate(num_pce, '０１２３４５６７８９', '0123456789'),
                          '^(?i) *(?:pce|[+-])?0*([1-9][0-9]*)(?:\.0+)? *$', 1) AS digits
    FROM (SELECT num_pce, msg_id FROM topic_readings UNION ALL SELECT num_pce, NULL FROM conso)
    GROUP BY num_pce
)
SELECT sent.num_pce, sent.record_count, count(*) AS candidate_count,
       if(count(*) = 1, min(known.num_pce), NULL) AS repaired_pce
FROM ids sent JOIN ids known USING (digits)
WHERE digits <> '' AND known.is_loaded AND NOT sent.is_loaded
GROUP BY ALL
