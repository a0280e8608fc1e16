"""Loading and auditing the delivered sales feed.

A message may be delivered several times as identical rows; every view here
counts a message once. Lines are split on every comma with no quoting, so a
quoted value with commas shifts the fields like any other text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import text as tx
from ledgerline.operators import parse
from ledgerline.schema import MEASURES
from ledgerline.sources import tables
from ledgerline.plans.records_sql import ANY_DATE_SQL, RECORDS_SQL, TYPED_COLUMNS_SQL

DEFAULT_LATE_DAYS = 30


# ---------------------------------------------------------------- parsing

def parsed_raw(feed: DataFrame) -> DataFrame:
    return parse.raw_records(parse.delivered_once(feed))


def parsed_typed(feed: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    return parse.typed_records(parse.delivered_once(feed), keep=keep)


def rejected(feed: DataFrame) -> DataFrame:
    return parse.distinct_messages(parse.quarantine(feed))


def feed_parse_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines as 14 named text fields, one row per distinct message."""
    return parsed_raw(tables.feed(spark, data_dir))


def feed_parse_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales records (numeric id and measures, total 0.0), one per message."""
    return parsed_typed(tables.feed(spark, data_dir))


def feed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message the typed load rejects, with the first failing check."""
    return rejected(tables.feed(spark, data_dir))


def load_feed(spark: SparkSession, feed_path: str, typed_path: str, quarantine_path: str,
              raw_path: str | None = None, raw_rejects_path: str | None = None,
              mode: str = "errorifexists") -> None:
    """Batch load: write typed records and quarantined messages as Parquet tables.

    With `raw_path`, also write the 14-field raw split, and with
    `raw_rejects_path` the messages that cannot be split into 14 fields.
    The feed is read with its declared schema; nothing is inferred.
    """
    f = tables.read_feed(spark, feed_path)
    parsed_typed(f, keep=("msg_id", "batch_file", "sent_at")).write.mode(mode).parquet(typed_path)
    rejected(f).write.mode(mode).parquet(quarantine_path)
    if raw_path is not None:
        parsed_raw(f).write.mode(mode).parquet(raw_path)
    if raw_rejects_path is not None:
        parse.distinct_messages(parse.raw_rejects(f)).write.mode(mode).parquet(raw_rejects_path)


# ---------------------------------------------------------------- dedup and audit

def dedup_messages(feed: DataFrame) -> DataFrame:
    """One row per msg_id with its delivery count; lines kept exactly.

    Copies of a message are identical rows, so grouping on every column is
    grouping on msg_id; it keeps the aggregate hash-based (keeping the first
    of each text column would force a sort-based one)."""
    return feed.groupBy("msg_id", "batch_file", "sent_at", "line").agg(F.count(F.lit(1)).alias("deliveries"))


def quarantine_reasons(feed: DataFrame) -> DataFrame:
    """Rejected messages per file and reason. Copies of a message share its file
    and reason, so distinct (file, reason, msg_id) counts each message once."""
    q = parse.quarantine(feed).select("batch_file", "reason", "msg_id").distinct()
    return q.groupBy("batch_file", "reason").agg(F.count(F.lit(1)).alias("messages"))


def quarantine_reasons_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages of each delivered file the typed load rejects, per reason."""
    return quarantine_reasons(tables.feed(spark, data_dir))


def feed_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated deliveries collapsed to one row per message, with how often it arrived."""
    return dedup_messages(tables.feed(spark, data_dir))


def message_stats(feed: DataFrame) -> DataFrame:
    """Per (file, msg_id): deliveries, whether the typed load rejects it, send span.
    Copies of a message share its file, so its verdict is decided here once."""
    c = parse.classified(feed).select("batch_file", "msg_id", "sent_at",
                                      F.col("reason").isNotNull().alias("bad"))
    return c.groupBy("batch_file", "msg_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("bad").alias("bad"),
        F.min("sent_at").alias("first"), F.max("sent_at").alias("last"))


def file_totals(per_msg: DataFrame) -> DataFrame:
    """Per file totals from per-message statistics."""
    per_file = per_msg.groupBy("batch_file").agg(
        F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("messages"),
        F.count_if("bad").alias("rejected"),
        F.min("first").alias("first_sent_at"), F.max("last").alias("last_sent_at"))
    return per_file.select(
        "batch_file", "deliveries", "messages", (F.col("deliveries") - F.col("messages")).alias("repeats"),
        "rejected", (F.col("messages") - F.col("rejected")).alias("loaded"), "first_sent_at", "last_sent_at")


def file_audit(feed: DataFrame) -> DataFrame:
    """Per file: deliveries, distinct messages, repeats, rejected and loaded messages, send span.

    Two partial-aggregated levels, (file, msg_id) then file, so a hot file is
    reduced on the map side at both levels.
    """
    return file_totals(message_stats(feed))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: deliveries, messages, repeats, rejects and the span of send times."""
    return file_audit(tables.feed(spark, data_dir))


# ---------------------------------------------------------------- data quality

def late(typed: DataFrame, days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    """Messages sent more than `days` days after their order date (UTC calendar days)."""
    d = typed.select("msg_id", "orderID", tx.parse_mdy("orderDate").alias("order_date"), "sent_at")
    d = d.where(F.col("order_date").isNotNull()).withColumn(
        "days_late", F.datediff(tx.utc_date("sent_at"), F.col("order_date")).cast("int"))
    return d.where(F.col("days_late") > days)


def late_messages(spark: SparkSession, data_dir: str, days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    """Messages sent long after their order date: late arrivals among newer orders."""
    f = tables.feed(spark, data_dir)
    typed = parse.typed_records(f, keep=("msg_id", "sent_at")).select("msg_id", "sent_at", "orderID", "orderDate")
    return parse.distinct_messages(late(typed, days)).select("msg_id", "orderID", "order_date", "sent_at", "days_late")


def consistency(typed: DataFrame) -> DataFrame:
    """First failing check of revenue = units x price, cost = units x cost and
    profit = revenue - cost, compared in whole cents; 'units' when units is not an integer."""
    def cents(c):
        return F.round(F.col(c) * 100).cast("decimal(38,0)")

    units_ok = F.col("unitsSold").rlike(tx.INTEGER_TEXT)
    units = F.col("unitsSold").try_cast("decimal(38,0)")
    check = (F.when(~units_ok | units.isNull(), F.lit("units"))
             .when(cents("totalRevenue") != units * cents("unitPrice"), F.lit("revenue"))
             .when(cents("totalCost") != units * cents("unitCost"), F.lit("cost"))
             .when(cents("totalProfit") != cents("totalRevenue") - cents("totalCost"), F.lit("profit")))
    return typed.select("msg_id", "orderID", check.alias("check")).where(F.col("check").isNotNull())


def revenue_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records whose revenue, cost or profit disagree with units and unit prices."""
    typed = parse.typed_records(tables.feed(spark, data_dir))
    return parse.distinct_messages(consistency(typed))


def name_variants(raw: DataFrame, column: str = "country") -> DataFrame:
    """Spellings of one name that differ only by case, surrounding space or Unicode form.

    Messages are counted per raw spelling first; the Unicode normalization then
    runs only on the distinct spellings, a small table.
    """
    counts = raw.groupBy(F.col(column).alias("variant")).agg(F.count_distinct("msg_id").alias("messages"))
    canon = counts.withColumn("canonical", F.lower(tx.nfc(tx.trim_space("variant"))))
    w = Window.partitionBy("canonical")
    return (canon.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= 2)
            .select("canonical", "variant", "messages"))


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries written in several spellings that differ by case, spaces or Unicode form."""
    raw = parse.raw_records(tables.feed(spark, data_dir), keep=("msg_id",)).select("msg_id", "country")
    return name_variants(raw)


NAMES = ["country", "itemType", "salesChannel"]


def common_spellings(counts: DataFrame, column: str) -> DataFrame:
    """Maps each text of `column` to the spelling to use for it: without surrounding spaces, in
    composed Unicode form, and of those that differ only by case the one with most messages (ties:
    first in byte order). `counts` holds texts with their number of `messages`."""
    spelled = (counts.groupBy(column).agg(F.sum("messages").alias("messages"))
               .withColumn("_clean", tx.nfc(tx.trim_space(column))))
    per_spelling = spelled.groupBy("_clean").agg(F.sum("messages").alias("messages"))
    first = F.min(F.struct(-F.col("messages"), "_clean"))
    chosen = per_spelling.groupBy(F.lower("_clean").alias("_same")).agg(first["_clean"].alias(f"_{column}"))
    return spelled.withColumn("_same", F.lower("_clean")).join(chosen, "_same").select(column, f"_{column}")


def clean_records(typed: DataFrame) -> DataFrame:
    """Typed records with one spelling per country, item type and channel, dates and whole units.

    The spellings are found on the distinct combinations of the three names, so the records are
    joined once, with a table that stays small however many records there are."""
    counts = typed.groupBy(*NAMES).agg(F.count(F.lit(1)).alias("messages"))
    spellings = counts.select(*NAMES)
    for column in NAMES:
        spellings = spellings.join(common_spellings(counts, column), column)
    return typed.join(spellings, NAMES).select(
        "msg_id", "orderID", "region", *[F.col(f"_{c}").alias(c) for c in NAMES], "orderPriority",
        tx.parse_any_date("orderDate").alias("order_date"), tx.parse_any_date("shipDate").alias("ship_date"),
        tx.lenient_long("unitsSold").alias("units"), *MEASURES)


def sales_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed sales record in a form ready for analysis; no record is dropped."""
    return clean_records(feed_parse_typed(spark, data_dir))


# ---------------------------------------------------------------- DuckDB restatements

FEED_PARSE_RAW_SQL = RECORDS_SQL + "SELECT * FROM raw"

FEED_PARSE_TYPED_SQL = RECORDS_SQL + f"SELECT {TYPED_COLUMNS_SQL} FROM typed"

FEED_LINE_QUARANTINE_SQL = RECORDS_SQL + r"""
SELECT msg_id, batch_file, reason, line FROM (
  SELECT *, CASE
    WHEN line IS NULL THEN 'null'
    WHEN regexp_full_match(regexp_replace(line, '\r$', ''), ' *') THEN 'blank'
    WHEN len(f) < 14 THEN 'fields'
    WHEN NOT (regexp_full_match(f[7], '-?[0-9]+') AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL) THEN 'order_id'
    WHEN NOT (regexp_full_match(f[10], '[+-]?[0-9]+(\.[0-9]+)?')
              AND regexp_full_match(f[11], '[+-]?[0-9]+(\.[0-9]+)?')
              AND regexp_full_match(f[12], '[+-]?[0-9]+(\.[0-9]+)?')
              AND regexp_full_match(f[13], '[+-]?[0-9]+(\.[0-9]+)?')
              AND regexp_full_match(f[14], '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'number'
  END AS reason FROM split) s
WHERE reason IS NOT NULL
"""

FEED_DEDUP_MESSAGES_SQL = RECORDS_SQL + "SELECT msg_id, batch_file, sent_at, line, deliveries FROM msgs"

FEED_FILE_AUDIT_SQL = RECORDS_SQL + """
SELECT f.batch_file, f.deliveries, f.messages, f.deliveries - f.messages AS repeats,
       coalesce(q.rejected, 0) AS rejected, f.messages - coalesce(q.rejected, 0) AS loaded,
       f.first_sent_at, f.last_sent_at
FROM (SELECT batch_file, count(*) AS deliveries, count(DISTINCT msg_id) AS messages,
             min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
      FROM sales_feed GROUP BY batch_file) f
LEFT JOIN (SELECT batch_file, count(*) AS rejected FROM msgs
           WHERE msg_id NOT IN (SELECT msg_id FROM typed) GROUP BY batch_file) q
  ON f.batch_file = q.batch_file
"""

LATE_MESSAGES_SQL = RECORDS_SQL + """
SELECT msg_id, orderID, order_date, sent_at, days_late FROM (
  SELECT msg_id, orderID, sent_at, d AS order_date,
         CAST(date_diff('day', d, CAST(timezone('UTC', sent_at) AS DATE)) AS INTEGER) AS days_late
  FROM (SELECT *, CASE WHEN regexp_full_match(orderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                       THEN try_strptime(orderDate, '%m/%d/%Y')::DATE END AS d FROM typed) t
  WHERE d IS NOT NULL) x
WHERE days_late > 30
"""

REVENUE_CONSISTENCY_CHECK_SQL = RECORDS_SQL + """
SELECT msg_id, orderID, chk AS "check" FROM (
  SELECT msg_id, orderID, CASE
    WHEN NOT regexp_full_match(unitsSold, '-?[0-9]+') THEN 'units'
    WHEN round(totalRevenue * 100) <> CAST(unitsSold AS HUGEINT) * round(unitPrice * 100) THEN 'revenue'
    WHEN round(totalCost * 100) <> CAST(unitsSold AS HUGEINT) * round(unitCost * 100) THEN 'cost'
    WHEN round(totalProfit * 100) <> round(totalRevenue * 100) - round(totalCost * 100) THEN 'profit'
  END AS chk FROM typed) c
WHERE chk IS NOT NULL
"""

COUNTRY_NAME_VARIANTS_SQL = RECORDS_SQL + r"""
SELECT canonical, variant, messages FROM (
  SELECT *, count(*) OVER (PARTITION BY canonical) AS spellings FROM (
    SELECT country AS variant,
           lower(nfc_normalize(regexp_replace(country, '^\s+|\s+$', '', 'g'))) AS canonical,
           count(*) AS messages
    FROM raw GROUP BY country) v) w
WHERE spellings >= 2
"""

SALES_CLEAN_RECORDS_SQL = RECORDS_SQL + r"""
, cleaned AS (
  SELECT *, nfc_normalize(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS c,
         nfc_normalize(regexp_replace(itemType, '^\s+|\s+$', '', 'g')) AS i,
         nfc_normalize(regexp_replace(salesChannel, '^\s+|\s+$', '', 'g')) AS s FROM typed),
cs AS (SELECT lower(c) AS k, arg_min(c, (-n, encode(c))) AS v FROM (SELECT c, count(*) AS n FROM cleaned GROUP BY c) x GROUP BY 1),
its AS (SELECT lower(i) AS k, arg_min(i, (-n, encode(i))) AS v FROM (SELECT i, count(*) AS n FROM cleaned GROUP BY i) x GROUP BY 1),
ss AS (SELECT lower(s) AS k, arg_min(s, (-n, encode(s))) AS v FROM (SELECT s, count(*) AS n FROM cleaned GROUP BY s) x GROUP BY 1)
SELECT msg_id, orderID, region, cs.v AS country, its.v AS itemType, ss.v AS salesChannel, orderPriority,
""" + f"       {ANY_DATE_SQL.format(c='orderDate')} AS order_date, {ANY_DATE_SQL.format(c='shipDate')} AS ship_date," + r"""
       CASE WHEN regexp_full_match(unitsSold, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(trunc(TRY_CAST(unitsSold AS DOUBLE)) AS BIGINT) END AS units,
       unitPrice, unitCost, totalRevenue, totalCost, totalProfit
FROM cleaned JOIN cs ON cs.k = lower(c) JOIN its ON its.k = lower(i) JOIN ss ON ss.k = lower(s)
"""

QUARANTINE_REASONS_BY_FILE_SQL = "SELECT batch_file, reason, count(*) AS messages FROM (" + \
    FEED_LINE_QUARANTINE_SQL + ") q GROUP BY batch_file, reason"
