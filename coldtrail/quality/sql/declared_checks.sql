-- The column checks. A check may name the column that its values must occur in, or list them.
WITH declared (check_name, targets, parent, accepted) AS (VALUES
    ('unique', [
        'campaigns.campaign_id', 'message_types.message_type', 'stg_leads.slug',
        'stg_lead_status.contact_email', 'stg_sends.send_id', 'stg_replies.reply_id', 'dim_lead.lead_key',
        'dim_date.date_day', 'dim_campaign.campaign_id', 'fact_sends.send_id', 'fact_replies.reply_id',
        'mart_weekly_funnel.week_start', 'mart_reply_rate_by_message_type.message_type',
        'mart_ml_training_set.slug'
    ], NULL, NULL),
    ('not_null', [
        'campaigns.campaign_id', 'message_types.message_type', 'stg_leads.slug',
        'stg_lead_status.contact_email', 'stg_lead_status.slug',
        'stg_sends.send_id', 'stg_sends.sent_on', 'stg_sends.address', 'stg_sends.bounced',
        'stg_replies.reply_id', 'stg_replies.received_on', 'stg_replies.address',
        'dim_lead.lead_key', 'dim_lead.slug', 'dim_lead.valid_from', 'dim_lead.is_current',
        'dim_date.date_day', 'dim_date.week_start', 'dim_campaign.campaign_id',
        'fact_sends.send_id', 'fact_sends.lead_key', 'fact_sends.campaign_id', 'fact_sends.date_day',
        'fact_sends.message_type', 'fact_sends.touch_number', 'fact_sends.bounced', 'fact_sends.delivered',
        'fact_replies.reply_id', 'fact_replies.send_id', 'fact_replies.lead_key',
        'fact_replies.is_human_reply', 'fact_replies.days_to_reply',
        'mart_weekly_funnel.week_start', 'mart_weekly_funnel.emails_sent', 'mart_weekly_funnel.human_replies',
        'mart_reply_rate_by_message_type.message_type', 'mart_reply_rate_by_message_type.sends',
        'mart_ml_training_set.slug', 'mart_ml_training_set.replied', 'mart_ml_training_set.campaign_id'
    ], NULL, NULL),
    ('accepted_values', ['stg_leads.tier'], NULL, ['A', 'B', 'C', 'SKIP']),
    ('accepted_values', ['stg_leads.email_confidence'], NULL, ['HIGH', 'MED', 'LOW', 'NONE']),
    ('accepted_values', ['stg_leads.verify_result'], NULL, ['ok', 'catch_all', 'invalid']),
    ('accepted_values', ['stg_lead_status.status'], NULL, ['sent', 'unsent', 'queued', 'bounced']),
    ('accepted_values', ['dim_lead.status'], NULL, ['sent', 'unsent', 'queued', 'bounced', 'none']),
    ('accepted_values', ['stg_replies.kind', 'fact_replies.kind'], NULL, ['reply', 'auto-ack', 'redirect', 'close']),
    ('accepted_values', ['stg_sends.message_type'], 'message_types.message_type', NULL),
    ('relationships', ['message_types.campaign_id'], 'campaigns.campaign_id', NULL),
    ('relationships', ['stg_sends.address'], 'stg_leads.contact_email', NULL),
    ('relationships', ['stg_replies.address'], 'stg_sends.address', NULL),
    ('relationships', ['fact_sends.campaign_id'], 'dim_campaign.campaign_id', NULL),
    ('relationships', ['fact_sends.lead_key', 'fact_replies.lead_key'], 'dim_lead.lead_key', NULL),
    ('relationships', ['fact_sends.date_day', 'fact_replies.date_day'], 'dim_date.date_day', NULL),
    ('relationships', ['fact_replies.send_id'], 'fact_sends.send_id', NULL)
)
SELECT check_name, unnest(targets) AS target, parent, accepted FROM declared
