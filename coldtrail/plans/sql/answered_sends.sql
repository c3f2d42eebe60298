-- Each send with the number of inbound messages that are attributed to it.
SELECT
    *,
    (SELECT count(*) FROM fact_replies AS r WHERE r.send_id = s.send_id AND is_human_reply) AS humans,
    (SELECT count(*) FROM fact_replies AS r WHERE r.send_id = s.send_id AND NOT is_human_reply) AS machines
FROM fact_sends AS s
