-- Small integer codes for gender, customer type and territory region.
SELECT unified_customer_id, gender_encoded, customer_type_encoded, region_encoded
FROM customer_features
