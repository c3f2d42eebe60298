WITH contacts AS (
    SELECT min(sent_on) AS day FROM fact_sends GROUP BY slug
)
SELECT
    *,
    (SELECT count(*) FROM contacts WHERE day = d.date_day) AS leads_first_contacted,
    (SELECT count(*) FROM fact_sends WHERE sent_on = d.date_day) AS emails_sent,
    (SELECT count(*) FROM fact_sends WHERE sent_on = d.date_day AND touch_number = 1) AS first_touches,
    (SELECT count(*) FROM fact_sends WHERE sent_on = d.date_day AND bounced) AS bounced,
    (SELECT count(*) FROM fact_sends WHERE sent_on = d.date_day AND delivered) AS delivered,
    (SELECT count(*) FROM fact_replies WHERE received_on = d.date_day AND kind = 'reply') AS human_replies,
    (SELECT count(*) FROM fact_replies WHERE received_on = d.date_day AND kind <> 'reply') AS machine_responses
FROM dim_date AS d
