-- Worklist: customers scoring 40 or more, with reasons, action and priority.
SELECT f.unified_customer_id, f.erp_customer_id, c.customer_name, c.email, c.phone,
       c.territory, c.customer_group, f.churn_risk_score, f.engagement_health_score,
       CASE WHEN f.churn_risk_score >= 60 THEN 'Critical' ELSE 'High' END AS risk_category,
       f.total_transaction_amount AS lifetime_value, f.avg_transaction_amount,
       concat_ws(', ',
           CASE WHEN f.has_open_complaint = 1 THEN 'Open complaint' END,
           CASE WHEN f.has_high_priority_complaint = 1 THEN 'High priority complaint' END,
           CASE WHEN f.days_since_last_transaction > 60 THEN 'Inactive 60+ days' END,
           CASE WHEN f.days_since_last_transaction > 90 THEN 'Inactive 90+ days' END,
           CASE WHEN f.tenure_days <= 90 THEN 'New customer' END,
           CASE WHEN c.sessions_last_30d = 0 AND c.total_digital_sessions > 0
                THEN 'Stopped using app' END) AS risk_factors,
       c.last_transaction_date, c.last_engagement_date, c.last_case_date,
       f.days_since_last_transaction, f.days_since_last_engagement,
       CASE WHEN f.has_open_complaint = 1 THEN 'Resolve open complaint immediately'
            WHEN f.days_since_last_transaction > 90 THEN 'Proactive outreach - win back campaign'
            WHEN f.days_since_last_transaction > 60 THEN 'Check-in call from RM'
            WHEN f.tenure_days <= 90 THEN 'Onboarding follow-up'
            WHEN c.sessions_last_30d = 0 AND c.total_digital_sessions > 0
                THEN 'Re-engage with app promotion'
            ELSE 'Schedule relationship review' END AS recommended_action,
       CAST(round(0.6 * f.churn_risk_score
                  + least(40, CAST(f.total_transaction_amount AS DECIMAL(38, 10)) * 0.0001), 1)
            AS DOUBLE) AS priority_score,
       c.rm_note_count, c.rm_last_note_date
FROM customer_features f JOIN customer_360 c USING (unified_customer_id)
WHERE f.churn_risk_score >= 40
