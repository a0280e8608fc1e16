"""Order state: the latest valid message per orderID, and reports over it.

An order may be sent again later as a correction (a new message). Its current
state is the message with the latest sent_at, ties to the larger msg_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import text as tx
from ledgerline.functions.binary import double_to_be_hex, long_to_be_hex
from ledgerline.operators import parse
from ledgerline.operators.latest import latest_by
from ledgerline.schema import RAW_FIELDS
from ledgerline.sources import tables
from ledgerline.plans.records_sql import RECORDS_SQL

DEFAULT_AS_OF = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)
PAYLOAD = [f for f in RAW_FIELDS if f != "orderID"]
STATE_COLUMNS = ["orderID", "msg_id", "sent_at", "versions"] + PAYLOAD


def current_state(typed: DataFrame) -> DataFrame:
    """One row per orderID: the winning message's fields and the number of versions.

    `typed` holds typed records with msg_id and sent_at, each message once.
    """
    s = latest_by(typed, ["orderID"], ["sent_at", "msg_id"], PAYLOAD, count_as="versions")
    return s.select(*STATE_COLUMNS)


def typed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    f = tables.feed(spark, data_dir)
    return parse.typed_records(parse.delivered_once(f), keep=("msg_id", "sent_at"))


def order_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every order with how many versions were seen."""
    return current_state(typed_messages(spark, data_dir))


def order_state_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """State of every order as it stood at a send time, from the messages sent up to then. The
    filter reaches the Parquet scan, so later messages are never parsed."""
    sent = tables.feed(spark, data_dir).where(F.col("sent_at") <= F.lit(as_of))
    return current_state(parse.typed_records(parse.delivered_once(sent), keep=("msg_id", "sent_at")))


def open_by_day(state: DataFrame) -> DataFrame:
    """Per region and calendar day the orders placed but not yet shipped, and their revenue.

    Orders enter on their order date and leave on their ship date. These steps are summed per day
    and then run up within a region, so the work follows the number of days, not of open orders;
    only then are the days between two steps filled in. Revenue is summed in exact decimals, so that
    nothing remains of orders that have left; one of 10^22 or more counts as none."""
    revenue = F.coalesce(F.col("totalRevenue").try_cast("decimal(28,6)"), F.lit(0).cast("decimal(28,6)"))
    spans = state.select("region", tx.parse_mdy("orderDate").alias("placed"), tx.parse_mdy("shipDate").alias("shipped"),
                         revenue.alias("revenue")).where(F.col("shipped") > F.col("placed"))
    steps = spans.select("region", F.inline(F.array(
        F.struct(F.col("placed").alias("day"), F.lit(1).alias("orders"), F.col("revenue")),
        F.struct(F.col("shipped").alias("day"), F.lit(-1).alias("orders"), (-F.col("revenue")).alias("revenue")))))
    daily = steps.groupBy("region", "day").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    w = Window.partitionBy("region").orderBy("day")
    runs = daily.select("region", "day", F.sum("orders").over(w).alias("open_orders"),
                        F.sum("revenue").over(w).cast("double").alias("open_revenue"), F.lead("day").over(w).alias("until"))
    days = F.explode(F.sequence("day", F.date_sub("until", 1)))
    return runs.where("open_orders > 0").select("region", days.alias("day"), "open_orders", "open_revenue")


def open_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog per region and day, over current order states."""
    fields = ["region", "orderDate", "shipDate", "totalRevenue"]
    typed = parse.typed_records(tables.feed(spark, data_dir), keep=("msg_id", "sent_at"))
    # the newest message per order is the same with repeated messages, so they needn't be dropped first
    state = latest_by(typed.select("orderID", "sent_at", "msg_id", *fields), ["orderID"], ["sent_at", "msg_id"], fields)
    return open_by_day(state)


def revenue_by_known_month(typed: DataFrame) -> DataFrame:
    """How each order month's orders and revenue looked after every month that changed them.

    Of each order only the last message of a calendar month matters. It enters its order month and
    takes the order's message before it out of the month that one counted towards. These changes are
    summed and then run up, so no state is built for each month. Revenue is summed in exact decimals."""
    month = F.trunc(tx.utc_date("sent_at"), "month")
    fields = ["orderDate", "totalRevenue"]
    last = latest_by(typed.select("orderID", month.alias("known_month"), "sent_at", "msg_id", *fields),
                     ["orderID", "known_month"], ["sent_at", "msg_id"], fields)
    counted = last.select("orderID", "known_month", F.struct(
        F.trunc(tx.parse_mdy("orderDate"), "month").alias("order_month"),
        F.coalesce(F.col("totalRevenue").try_cast("decimal(28,6)"), F.lit(0).cast("decimal(28,6)")).alias("revenue")).alias("now"))
    before = F.lag("now").over(Window.partitionBy("orderID").orderBy("known_month"))
    changes = counted.select("known_month", "now", before.alias("before")).select("known_month", F.inline(F.array(
        F.struct(F.col("now.order_month"), F.lit(1).alias("orders"), F.col("now.revenue")),
        F.struct(F.col("before.order_month"), F.lit(-1).alias("orders"), (-F.col("before.revenue")).alias("revenue")))))
    monthly = (changes.where("order_month is not null").groupBy("order_month", "known_month")
               .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))
    so_far = Window.partitionBy("order_month").orderBy("known_month")
    return monthly.select("order_month", "known_month", F.sum("orders").over(so_far).alias("orders"),
                          F.sum("revenue").over(so_far).cast("double").alias("revenue"))


def revenue_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each order month's revenue changed as late orders and corrections arrived."""
    return revenue_by_known_month(parse.typed_records(tables.feed(spark, data_dir), keep=("msg_id", "sent_at")))


def correction_log(typed: DataFrame) -> DataFrame:
    """Orders with several versions: first and latest version's units and revenue."""
    first = F.min(F.struct("sent_at", "msg_id", "unitsSold", "totalRevenue"))
    last = F.max(F.struct("sent_at", "msg_id", "unitsSold", "totalRevenue"))
    g = typed.groupBy("orderID").agg(F.count(F.lit(1)).alias("versions"), first.alias("_f"), last.alias("_l"))
    return g.where(F.col("versions") >= 2).select(
        "orderID", "versions", F.col("_f.msg_id").alias("first_msg_id"), F.col("_l.msg_id").alias("last_msg_id"),
        F.col("_f.unitsSold").alias("first_units"), F.col("_l.unitsSold").alias("last_units"),
        (F.col("_l.totalRevenue") - F.col("_f.totalRevenue")).alias("revenue_change"))


def order_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """For orders sent more than once, units and revenue of the first and the latest version."""
    return correction_log(typed_messages(spark, data_dir))


def item_margin_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost, profit and margin per item type and order year over current orders."""
    s = order_current_state(spark, data_dir).withColumn("year", tx.year_token("orderDate"))
    g = s.where(F.col("year").isNotNull()).groupBy("itemType", "year").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("totalRevenue").alias("revenue"),
        F.sum("totalCost").alias("cost"), F.sum("totalProfit").alias("profit"))
    margin = F.when(F.col("revenue") != 0, F.col("profit") / F.col("revenue"))
    return g.withColumn("margin", margin)


def top_items_by_country(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The item types with the highest revenue in each country (a top-k report)."""
    s = order_current_state(spark, data_dir)
    g = s.groupBy("country", "itemType").agg(F.sum("totalRevenue").alias("revenue"))
    w = Window.partitionBy("country").orderBy(F.col("revenue").desc(), F.col("itemType").asc())
    ranked = g.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("country", "rank", "itemType", "revenue")


def monthly_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and units per region and calendar month of the order date."""
    s = order_current_state(spark, data_dir).withColumn("_d", tx.parse_mdy("orderDate"))
    s = s.where(F.col("_d").isNotNull()).withColumn("month", F.trunc("_d", "month"))
    units = F.when(F.col("unitsSold").rlike(tx.INTEGER_TEXT), F.col("unitsSold").try_cast("bigint"))
    return s.groupBy("region", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("totalRevenue").alias("revenue"), F.sum(units).alias("units"))


def ship_delay_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to shipment per order priority, over current orders."""
    s = order_current_state(spark, data_dir)
    d = s.select("orderPriority", F.datediff(tx.parse_mdy("shipDate"), tx.parse_mdy("orderDate")).alias("delay"))
    return d.where(F.col("delay").isNotNull()).groupBy("orderPriority").agg(
        F.count(F.lit(1)).alias("orders"), F.min("delay").cast("int").alias("min_delay"),
        F.max("delay").cast("int").alias("max_delay"), F.avg("delay").alias("avg_delay"))


def sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability `fraction`, decided by a hash of (key, seed):
    the same parameters pick the same keys at any input size or partitioning."""
    h = F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return df.where(h.cast("double") / float(1 << 53) < fraction)


def sample_orders(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible uniform sample of current orders.

    The keep decision depends on orderID alone, so it is taken on the typed
    records before the latest-per-order aggregation: the sample of current
    states equals the current states of the sampled orders, and the shuffle
    carries only the sampled fraction.
    """
    return current_state(sample(typed_messages(spark, data_dir), "orderID", fraction, seed))


def approx_distinct_orders_by_country(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct orderIDs per country: one HyperLogLog++ pass, no dedup shuffle."""
    typed = parse.typed_records(tables.feed(spark, data_dir)).select("country", "orderID")
    return typed.groupBy("country").agg(F.approx_count_distinct("orderID", rsd).alias("approx_orders"))


def heavy_hitters(records: DataFrame, key: str, id_col: str, share: float) -> DataFrame:
    """Values of `key` holding at least `share` of the distinct `id_col` values, with
    their counts. Both steps aggregate on the map side and spill, so memory is bounded."""
    counts = records.select(key, id_col).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("est_messages"))
    total = F.sum("est_messages").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("_n", total).where(F.col("est_messages") >= F.col("_n") * share).select(key, "est_messages")


def approx_heavy_countries(spark: SparkSession, data_dir: str, share: float = 0.045) -> DataFrame:
    """Countries holding at least `share` of the distinct well-formed messages, in one
    pass over the whole feed."""
    raw = parse.raw_records(tables.feed(spark, data_dir), keep=("msg_id",)).select("msg_id", "country")
    return heavy_hitters(raw, "country", "msg_id", share)


def field_cells(state: DataFrame) -> DataFrame:
    """Every field of each order's current state as a cell; `value_hex` is NULL without a value.

    Row key `<orderID mod 256 as 2 hex digits>|<orderID>`, version = sent_at in
    milliseconds; family o holds text fields as UTF-8, family m the units as an
    8-byte big-endian integer and the money measures as 8-byte doubles.
    """
    key = F.concat(F.lpad(F.lower(F.hex(F.pmod(F.col("orderID"), F.lit(256)))), 2, "0"),
                   F.lit("|"), F.col("orderID").cast("string"))
    text = {"region": "region", "country": "country", "item_type": "itemType",
            "channel": "salesChannel", "priority": "orderPriority", "order_date": "orderDate"}
    money = {"unit_price": "unitPrice", "unit_cost": "unitCost", "revenue": "totalRevenue",
             "cost": "totalCost", "profit": "totalProfit"}
    units = F.when(F.col("unitsSold").rlike(tx.INTEGER_TEXT), F.col("unitsSold").try_cast("bigint"))
    cells = ([F.struct(F.lit("o").alias("family"), F.lit(q).alias("qualifier"), tx.hex_lower(c).alias("value_hex"))
              for q, c in text.items()]
             + [F.struct(F.lit("m").alias("family"), F.lit("units").alias("qualifier"),
                         long_to_be_hex(units).alias("value_hex"))]
             + [F.struct(F.lit("m").alias("family"), F.lit(q).alias("qualifier"),
                         double_to_be_hex(F.col(c)).alias("value_hex")) for q, c in money.items()])
    out = state.select(tx.hex_lower(key).alias("row_key_hex"), F.unix_millis("sent_at").alias("version"),
                       F.inline(F.array(*cells)))
    return out.select("row_key_hex", "family", "qualifier", "version", "value_hex")


def to_cells(state: DataFrame) -> DataFrame:
    """Put cells of the wide-column store for each order's current state, one per field with a value."""
    return field_cells(state).where(F.col("value_hex").isNotNull())


def orders_to_wide_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order states as put cells of the wide-column store, one cell per field."""
    return to_cells(order_current_state(spark, data_dir))


# ---------------------------------------------------------------- DuckDB restatements

ORDER_CURRENT_STATE_SQL = RECORDS_SQL + """
SELECT orderID, msg_id, sent_at, versions, region, country, itemType, salesChannel, orderPriority,
       orderDate, shipDate, unitsSold, unitPrice, unitCost, totalRevenue, totalCost, totalProfit
FROM current_state
"""

ORDER_CORRECTION_LOG_SQL = RECORDS_SQL + """
SELECT orderID, count(*) AS versions,
       arg_min(msg_id, (sent_at, msg_id)) AS first_msg_id, arg_max(msg_id, (sent_at, msg_id)) AS last_msg_id,
       arg_min(unitsSold, (sent_at, msg_id)) AS first_units, arg_max(unitsSold, (sent_at, msg_id)) AS last_units,
       arg_max(totalRevenue, (sent_at, msg_id)) - arg_min(totalRevenue, (sent_at, msg_id)) AS revenue_change
FROM typed GROUP BY orderID HAVING count(*) >= 2
"""

ORDER_STATE_AS_OF_SQL = ORDER_CURRENT_STATE_SQL.replace(
    "FROM sales_feed GROUP", "FROM sales_feed WHERE sent_at <= TIMESTAMPTZ '2016-01-01 00:00:00+00' GROUP")

# The state after every calendar month, built anew for each, and the months in which it changed.
REVENUE_DEVELOPMENT_SQL = RECORDS_SQL + """
, sent AS (
  SELECT *, CAST(date_trunc('month', timezone('UTC', sent_at)) AS DATE) AS sent_month,
         CASE WHEN regexp_full_match(orderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(date_trunc('month', try_strptime(orderDate, '%m/%d/%Y')) AS DATE) END AS order_month FROM typed),
months AS (SELECT DISTINCT sent_month AS known_month FROM sent),
states AS (
  SELECT known_month, orderID, max(struct_pack(a := sent_at, b := msg_id, m := order_month, r := totalRevenue)) AS s
  FROM months JOIN sent ON sent_month <= known_month GROUP BY known_month, orderID),
per_month AS (
  SELECT s.m AS order_month, known_month, count(*) AS orders, sum(s.r) AS revenue, list(s.b ORDER BY s.b) AS ids
  FROM states WHERE s.m IS NOT NULL GROUP BY s.m, known_month),
grid AS (SELECT order_month, known_month FROM (SELECT DISTINCT order_month FROM per_month) o CROSS JOIN months),
seen AS (
  SELECT order_month, known_month, coalesce(orders, 0) AS orders, coalesce(revenue, 0.0) AS revenue, coalesce(ids, []) AS ids,
         coalesce(lag(coalesce(ids, [])) OVER (PARTITION BY order_month ORDER BY known_month), []) AS before
  FROM grid LEFT JOIN per_month USING (order_month, known_month))
SELECT order_month, known_month, orders, revenue FROM seen WHERE ids <> before
"""

OPEN_ORDERS_BY_DAY_SQL = RECORDS_SQL + """
, spans AS (
  SELECT region, totalRevenue, placed, shipped FROM (
    SELECT region, totalRevenue,
           CASE WHEN regexp_full_match(orderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(orderDate, '%m/%d/%Y')::DATE END AS placed,
           CASE WHEN regexp_full_match(shipDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(shipDate, '%m/%d/%Y')::DATE END AS shipped
    FROM current_state) d WHERE shipped > placed)
SELECT region, CAST(day AS DATE) AS day, count(*) AS open_orders, sum(totalRevenue) AS open_revenue
FROM (SELECT region, totalRevenue, unnest(range(placed, shipped, INTERVAL 1 DAY)) AS day FROM spans) e
GROUP BY region, day
"""

ITEM_MARGIN_BY_YEAR_SQL = RECORDS_SQL + """
SELECT itemType, year, count(*) AS orders, sum(totalRevenue) AS revenue, sum(totalCost) AS cost,
       sum(totalProfit) AS profit,
       CASE WHEN sum(totalRevenue) <> 0 THEN sum(totalProfit) / sum(totalRevenue) END AS margin
FROM (SELECT *, CASE WHEN len(string_split(regexp_replace(orderDate, '/+$', ''), '/')) >= 3
                     THEN string_split(regexp_replace(orderDate, '/+$', ''), '/')[3] END AS year
      FROM current_state) s
WHERE year IS NOT NULL GROUP BY itemType, year
"""

TOP_ITEMS_BY_COUNTRY_SQL = RECORDS_SQL + """
SELECT country, CAST(rnk AS INTEGER) AS rank, itemType, revenue FROM (
  SELECT country, itemType, revenue,
         row_number() OVER (PARTITION BY country ORDER BY revenue DESC, itemType ASC) AS rnk
  FROM (SELECT country, itemType, sum(totalRevenue) AS revenue FROM current_state GROUP BY country, itemType) g
) r WHERE rnk <= 3
"""

MONTHLY_REVENUE_BY_REGION_SQL = RECORDS_SQL + """
SELECT region, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS orders,
       sum(totalRevenue) AS revenue,
       sum(CASE WHEN regexp_full_match(unitsSold, '-?[0-9]+') THEN CAST(unitsSold AS BIGINT) END) AS units
FROM (SELECT *, CASE WHEN regexp_full_match(orderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN try_strptime(orderDate, '%m/%d/%Y')::DATE END AS d FROM current_state) s
WHERE d IS NOT NULL GROUP BY region, month
"""

SHIP_DELAY_BY_PRIORITY_SQL = RECORDS_SQL + """
SELECT orderPriority, count(*) AS orders, CAST(min(delay) AS INTEGER) AS min_delay,
       CAST(max(delay) AS INTEGER) AS max_delay, avg(delay) AS avg_delay
FROM (SELECT orderPriority, date_diff('day', od, sd) AS delay FROM (
        SELECT *, CASE WHEN regexp_full_match(orderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                       THEN try_strptime(orderDate, '%m/%d/%Y')::DATE END AS od,
                  CASE WHEN regexp_full_match(shipDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                       THEN try_strptime(shipDate, '%m/%d/%Y')::DATE END AS sd
        FROM current_state) s
      WHERE od IS NOT NULL AND sd IS NOT NULL) d
GROUP BY orderPriority
"""


def run_orders_to_cells_job(spark: SparkSession, feed_path: str, store_path: str) -> None:
    """Upsert the current order states into a cell store folder.

    The store is versioned: a put with a newer version supersedes older ones,
    so appending is an upsert. A field without a value, such as units that a
    correction made unreadable, deletes its older versions. Running the job again appends identical rows,
    which the store counts once.
    """
    f = tables.read_feed(spark, feed_path)
    state = current_state(parse.typed_records(parse.delivered_once(f), keep=("msg_id", "sent_at")))
    cells = field_cells(state).select(
        F.unhex("row_key_hex").alias("row_key"), "family", "qualifier", "version",
        F.when(F.col("value_hex").isNull(), "delete").otherwise("put").alias("kind"),
        F.unhex("value_hex").alias("value"))
    cells.write.mode("append").parquet(store_path)
