SELECT
    'stg_' || entity AS table_name,
    split_part(declaration, ' ', 1) AS column_name,
    split_part(declaration, ' ', 2) AS kind,
    try_cast(split_part(declaration, ' ', 3) AS INT) AS max_length,
    position
FROM (
    VALUES
        ('accounts', [
            'account_id text 30', 'account_name text 100', 'industry text 100', 'country text',
            'signup_date moment', 'referral_source text 100', 'plan_tier text 50', 'seats int',
            'is_trial boolean', 'churn_flag boolean'
        ]),
        ('subscriptions', [
            'subscription_id text 30', 'account_id text 30', 'start_date moment',
            'end_date moment', 'plan_tier text 50', 'seats int', 'mrr_amount amount',
            'arr_amount amount', 'is_trial boolean', 'upgrade_flag boolean',
            'downgrade_flag boolean', 'churn_flag boolean', 'billing_frequency text 25',
            'auto_renew_flag boolean'
        ]),
        ('churn_events', [
            'churn_event_id text 30', 'account_id text 30', 'churn_date moment',
            'reason_code text 50', 'refund_amount_usd amount', 'preceding_upgrade_flag boolean',
            'preceding_downgrade_flag boolean', 'is_reactivation boolean', 'feedback_text text 1000'
        ]),
        ('feature_usage', [
            'usage_id text 30', 'subscription_id text 30', 'usage_date moment',
            'feature_name text 100', 'usage_count int', 'usage_duration_secs int',
            'error_count byte', 'is_beta_feature boolean'
        ]),
        ('support_tickets', [
            'ticket_id text 30', 'account_id text 30', 'submitted_at moment', 'closed_at moment',
            'resolution_time_hours int', 'priority text 20', 'first_response_time_minutes int',
            'satisfaction_score byte', 'escalation_flag boolean'
        ])
) AS entities (entity, declarations),
unnest(declarations) WITH ORDINALITY AS d (declaration, position)
