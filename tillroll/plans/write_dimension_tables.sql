-- Rows and columns of each stored dimension table.
SELECT 'dim_store' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(4 AS INTEGER) AS column_count FROM dim_store
UNION ALL SELECT 'dim_product', CAST(COUNT(*) AS BIGINT), CAST(4 AS INTEGER) FROM dim_product
UNION ALL SELECT 'dim_promotion', CAST(COUNT(*) AS BIGINT), CAST(3 AS INTEGER) FROM dim_promotion
UNION ALL SELECT 'dim_customer', CAST(COUNT(*) AS BIGINT), CAST(3 AS INTEGER) FROM dim_customer
