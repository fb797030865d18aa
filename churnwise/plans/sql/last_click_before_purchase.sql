WITH purchase AS (SELECT row_number() OVER () AS n, * FROM events WHERE event_type = 'purchase')
SELECT any_value(p.event_id) AS purchase_id, any_value(p.user_id) AS user_id, any_value(p.ts) AS purchase_ts,
       any_value(p.value) AS value,
       arg_max(c.event_id, (c.ts, c.event_id)) AS click_id, max(c.ts) AS click_ts
FROM purchase p
LEFT JOIN events c ON c.event_type = 'click' AND c.user_id = p.user_id
                  AND (c.ts < p.ts OR (c.ts = p.ts AND c.event_id < p.event_id))
GROUP BY p.n
