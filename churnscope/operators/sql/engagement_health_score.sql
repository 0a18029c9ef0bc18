-- Rule-based engagement health, 0..100.
SELECT unified_customer_id, engagement_health_score FROM customer_features
