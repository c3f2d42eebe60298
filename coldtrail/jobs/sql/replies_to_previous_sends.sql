-- With previous_sends_for_good as sends_by_viewpoint.
SELECT * FROM fact_replies
