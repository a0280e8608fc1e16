"""DuckDB SQL that restates the record sets, used to check the Spark plans.

Written independently of the DataFrame code, against the same Parquet tables
registered as views under their table names. Every query SQL elsewhere starts
with RECORDS_SQL and selects from its CTEs:

- msgs: one row per msg_id;
- split: the line without one trailing CR, split on commas, trailing empties dropped;
- raw: the 14 text fields of lines with at least 14 fields;
- typed: raw rows whose id and measures parse, with numbers converted;
- amounts: raw rows with units, cost, amount and year (NULL when undated).
"""

RECORDS_SQL = r"""
WITH msgs AS (
  SELECT msg_id, any_value(batch_file) AS batch_file, any_value(sent_at) AS sent_at,
         any_value(line) AS line, count(*) AS deliveries
  FROM sales_feed GROUP BY msg_id
),
split AS (
  SELECT *, string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS f
  FROM msgs
),
raw AS (
  SELECT msg_id, batch_file, sent_at,
         f[1] AS region, f[2] AS country, f[3] AS itemType, f[4] AS salesChannel,
         f[5] AS orderPriority, f[6] AS orderDate, f[7] AS orderID, f[8] AS shipDate,
         f[9] AS unitsSold, f[10] AS unitPrice, f[11] AS unitCost, f[12] AS totalRevenue,
         f[13] AS totalCost, f[14] AS totalProfit
  FROM split WHERE line IS NOT NULL AND len(f) >= 14
),
typed AS (
  SELECT msg_id, batch_file, sent_at, region, country, itemType, salesChannel, orderPriority,
         orderDate, CAST(orderID AS BIGINT) AS orderID, shipDate, unitsSold,
         CAST(unitPrice AS DOUBLE) AS unitPrice, CAST(unitCost AS DOUBLE) AS unitCost,
         CAST(totalRevenue AS DOUBLE) AS totalRevenue, CAST(totalCost AS DOUBLE) AS totalCost,
         CAST(totalProfit AS DOUBLE) AS totalProfit, CAST(0.0 AS DOUBLE) AS total
  FROM raw
  WHERE regexp_full_match(orderID, '-?[0-9]+') AND TRY_CAST(orderID AS BIGINT) IS NOT NULL
    AND regexp_full_match(unitPrice, '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(unitCost, '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(totalRevenue, '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(totalCost, '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(totalProfit, '[+-]?[0-9]+(\.[0-9]+)?')
),
amounts AS (
  SELECT *,
         CASE WHEN units IS NULL OR cost IS NULL THEN NULL
              WHEN units <= 0 THEN CAST(0.0 AS DOUBLE)
              WHEN salesChannel = 'Online' THEN units * cost - (units * cost * 2) / 100
              ELSE units * cost END AS amount
  FROM (
    SELECT *,
           CAST(trunc(TRY_CAST(unitsSold AS DOUBLE)) AS BIGINT) AS units,
           TRY_CAST(unitCost AS DOUBLE) AS cost,
           CASE WHEN len(string_split(regexp_replace(orderDate, '/+$', ''), '/')) >= 3
                THEN string_split(regexp_replace(orderDate, '/+$', ''), '/')[3] END AS year
    FROM raw
  ) r
),
current_state AS (
  SELECT orderID, arg_max(msg_id, (sent_at, msg_id)) AS msg_id, max(sent_at) AS sent_at,
         count(*) AS versions,
         arg_max(region, (sent_at, msg_id)) AS region, arg_max(country, (sent_at, msg_id)) AS country,
         arg_max(itemType, (sent_at, msg_id)) AS itemType,
         arg_max(salesChannel, (sent_at, msg_id)) AS salesChannel,
         arg_max(orderPriority, (sent_at, msg_id)) AS orderPriority,
         arg_max(orderDate, (sent_at, msg_id)) AS orderDate,
         arg_max(shipDate, (sent_at, msg_id)) AS shipDate,
         arg_max(unitsSold, (sent_at, msg_id)) AS unitsSold,
         arg_max(unitPrice, (sent_at, msg_id)) AS unitPrice,
         arg_max(unitCost, (sent_at, msg_id)) AS unitCost,
         arg_max(totalRevenue, (sent_at, msg_id)) AS totalRevenue,
         arg_max(totalCost, (sent_at, msg_id)) AS totalCost,
         arg_max(totalProfit, (sent_at, msg_id)) AS totalProfit
  FROM typed GROUP BY orderID
)
"""

TYPED_COLUMNS_SQL = ("msg_id, region, country, itemType, salesChannel, orderPriority, orderDate, orderID, "
                     "shipDate, unitsSold, unitPrice, unitCost, totalRevenue, totalCost, totalProfit, total")

# A date as month/day/year (yy: 20yy) or yyyy-mm-dd; format with c=<column>.
ANY_DATE_SQL = """CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE
  WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({c}, '%m/%d/%Y')::DATE
  WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}')
  THEN try_strptime(regexp_replace({c}, '/([0-9]{{2}})$', '/20\\1'), '%m/%d/%Y')::DATE END"""
