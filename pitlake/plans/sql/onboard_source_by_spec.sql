SELECT user_id, event_id, ts AS event_time, title_case(e.event_type) AS event_type, value AS event_value,
       strftime(ts, '%Y-%m-%d') AS batch_id
FROM events e
WHERE ts IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC, e.event_type DESC, value DESC) = 1
