-- Repeated identifiers in every raw table.
WITH counts AS (
SELECT 'encounters' AS table_name, 'ID' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT "ID" FROM encounters WHERE "ID" IS NOT NULL GROUP BY "ID" HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'subjects' AS table_name, 'ID' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT "ID" FROM subjects WHERE "ID" IS NOT NULL GROUP BY "ID" HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'roster' AS table_name, 'survey_username' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT "survey_username" FROM roster WHERE "survey_username" IS NOT NULL GROUP BY "survey_username" HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'bills' AS table_name, 'load_id' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT "load_id" FROM bills WHERE "load_id" IS NOT NULL GROUP BY "load_id" HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'demands' AS table_name, 'load_id' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT "load_id" FROM demands WHERE "load_id" IS NOT NULL GROUP BY "load_id" HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'payments' AS table_name, 'load_id' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT "load_id" FROM payments WHERE "load_id" IS NOT NULL GROUP BY "load_id" HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'water_connections' AS table_name, 'load_id' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT "load_id" FROM water_connections WHERE "load_id" IS NOT NULL GROUP BY "load_id" HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'tenant_expenses' AS table_name, 'load_id' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT "load_id" FROM tenant_expenses WHERE "load_id" IS NOT NULL GROUP BY "load_id" HAVING COUNT(*) > 1)) AS failures
)
SELECT table_name, column_name, rule, failures, failures = 0 AS passed FROM counts
