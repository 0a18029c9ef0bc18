-- Products with a banking category from the item group.
SELECT md5(name) AS product_key, name AS product_id, item_code, item_name AS product_name,
       item_group AS product_group,
       CASE WHEN lower(item_group) LIKE '%loan%' THEN 'Lending'
            WHEN lower(item_group) LIKE '%deposit%' THEN 'Deposits'
            WHEN lower(item_group) LIKE '%card%' THEN 'Cards'
            WHEN lower(item_group) LIKE '%insurance%' THEN 'Insurance'
            WHEN lower(item_group) LIKE '%invest%' THEN 'Investment'
            ELSE 'Other Services' END AS product_category,
       standard_rate
FROM erp_items
