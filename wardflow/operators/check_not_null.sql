-- NULL counts of the identifying columns of every raw table.
WITH counts AS (
SELECT 'encounters' AS table_name, 'ID' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "ID" IS NULL) AS failures FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'Subject_ID' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "Subject_ID" IS NULL) AS failures FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'audit' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "audit" IS NULL) AS failures FROM encounters
UNION ALL
SELECT 'subjects' AS table_name, 'ID' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "ID" IS NULL) AS failures FROM subjects
UNION ALL
SELECT 'subjects' AS table_name, 'Subject_type' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "Subject_type" IS NULL) AS failures FROM subjects
UNION ALL
SELECT 'subjects' AS table_name, 'audit' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "audit" IS NULL) AS failures FROM subjects
UNION ALL
SELECT 'roster' AS table_name, 'display_name' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "display_name" IS NULL) AS failures FROM roster
UNION ALL
SELECT 'roster' AS table_name, 'survey_username' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "survey_username" IS NULL) AS failures FROM roster
UNION ALL
SELECT 'bills' AS table_name, 'data' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "data" IS NULL) AS failures FROM bills
UNION ALL
SELECT 'bills' AS table_name, 'load_id' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "load_id" IS NULL) AS failures FROM bills
UNION ALL
SELECT 'bills' AS table_name, 'loaded_at' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "loaded_at" IS NULL) AS failures FROM bills
UNION ALL
SELECT 'demands' AS table_name, 'data' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "data" IS NULL) AS failures FROM demands
UNION ALL
SELECT 'demands' AS table_name, 'load_id' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "load_id" IS NULL) AS failures FROM demands
UNION ALL
SELECT 'demands' AS table_name, 'loaded_at' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "loaded_at" IS NULL) AS failures FROM demands
UNION ALL
SELECT 'payments' AS table_name, 'data' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "data" IS NULL) AS failures FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'load_id' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "load_id" IS NULL) AS failures FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'loaded_at' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "loaded_at" IS NULL) AS failures FROM payments
UNION ALL
SELECT 'tenant_expenses' AS table_name, 'data' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "data" IS NULL) AS failures FROM tenant_expenses
UNION ALL
SELECT 'tenant_expenses' AS table_name, 'load_id' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "load_id" IS NULL) AS failures FROM tenant_expenses
UNION ALL
SELECT 'tenant_expenses' AS table_name, 'loaded_at' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "loaded_at" IS NULL) AS failures FROM tenant_expenses
UNION ALL
SELECT 'water_connections' AS table_name, 'data' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "data" IS NULL) AS failures FROM water_connections
UNION ALL
SELECT 'water_connections' AS table_name, 'load_id' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "load_id" IS NULL) AS failures FROM water_connections
UNION ALL
SELECT 'water_connections' AS table_name, 'loaded_at' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "loaded_at" IS NULL) AS failures FROM water_connections
)
SELECT table_name, column_name, rule, failures, failures = 0 AS passed FROM counts
