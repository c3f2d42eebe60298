WITH weeks AS (
    SELECT week_start, iso_week_label, min(date_day) AS first_day, max(date_day) AS last_day
    FROM dim_date
    GROUP BY ALL
), contacts AS (
    SELECT min(sent_on) AS date_day FROM fact_sends GROUP BY slug
)
SELECT week_start, iso_week_label, contacted.*, sent.*, received.*
FROM weeks,
LATERAL (
    SELECT count(*) AS leads_first_contacted FROM contacts WHERE date_day BETWEEN first_day AND last_day
) AS contacted,
LATERAL (
    SELECT
        count(*) AS emails_sent, count(*) FILTER (touch_number = 1) AS first_touches,
        count(*) FILTER (bounced) AS bounced, count(*) FILTER (delivered) AS delivered
    FROM fact_sends WHERE date_day BETWEEN first_day AND last_day
) AS sent,
LATERAL (
    SELECT
        count(*) FILTER (is_human_reply) AS human_replies,
        count(*) FILTER (NOT is_human_reply) AS machine_responses
    FROM fact_replies WHERE date_day BETWEEN first_day AND last_day
) AS received
WHERE last_day >= ANY (SELECT date_day FROM fact_sends)
    AND first_day <= ANY (SELECT date_day FROM fact_sends UNION SELECT date_day FROM fact_replies)
