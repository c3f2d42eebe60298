-- With previous_fact_sends as fact_sends.
-- With previous_fact_replies as fact_replies.
SELECT * FROM dashboard_figures
