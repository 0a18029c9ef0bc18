-- The six executive measures as display text.
SELECT 'total_customers' AS metric, CAST(total_customers AS VARCHAR) AS value FROM executive_kpis
UNION ALL SELECT 'high_risk_customers', CAST(high_risk_customers AS VARCHAR) FROM executive_kpis
UNION ALL SELECT 'medium_risk_customers', CAST(medium_risk_customers AS VARCHAR) FROM executive_kpis
UNION ALL SELECT 'avg_risk_score', CAST(avg_risk_score AS VARCHAR) FROM executive_kpis
UNION ALL SELECT 'at_risk_revenue',
    '$' || format('{:,}', CAST(round_even(CAST(at_risk_revenue AS DECIMAL(38, 6)), 0) AS BIGINT))
    FROM executive_kpis
UNION ALL SELECT 'digital_adoption_rate', CAST(digital_adoption_pct AS VARCHAR) || '%'
    FROM executive_kpis
