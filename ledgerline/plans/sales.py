"""Sales analytics over delivered lines: channel amounts, grouped sums, item
pivots, lagged amount histories and measure histories.

The record set is the feed's lines split into 14 text fields, each message
once. A record needs a dated orderDate (three '/'-separated tokens) for the
yearly views; its year is the third token, as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import text as tx
from ledgerline.functions.amounts import channel_amount
from ledgerline.operators.aggregate import pivot_listed, pivot_map
from ledgerline.operators.parse import distinct_messages, raw_records, raw_rejects
from ledgerline.operators.window import add_lags, lag_previous
from ledgerline.schema import MEASURES
from ledgerline.sources import tables
from ledgerline.plans.records_sql import RECORDS_SQL

PIVOT_KEYS = ["region", "country", "salesChannel", "orderPriority"]
GROUP_KEYS = ["region", "country", "itemType", "salesChannel", "orderPriority", "year"]
HISTORY_PARTITION = ["region", "country", "itemType", "orderDate"]

# The country the focused pivot and history jobs report on, matched exactly.
FOCUS_COUNTRY = "India"
# Default item list of the explicit pivot (composed Unicode form).
DEFAULT_PIVOT_ITEMS = ["Lamp Oil", "Tea", "Café Beans"]


def with_amount(raw: DataFrame) -> DataFrame:
    """Add units (lenient integer), cost (lenient double) and the channel amount."""
    units = tx.lenient_long("unitsSold")
    cost = tx.lenient_double("unitCost")
    return raw.withColumns({"units": units, "cost": cost}).withColumn(
        "amount", channel_amount(F.col("units"), F.col("cost"), F.col("salesChannel")))


def dated_amounts(feed: DataFrame, country: str | None = None, deduplicate: bool = True) -> DataFrame:
    """Distinct dated records with year and amount; optionally one country only.

    Filters and the projection run before the msg_id deduplication so the
    shuffle carries only the kept rows and the seven columns needed.
    """
    raw = raw_records(feed, keep=("msg_id",))
    if country is not None:
        raw = raw.where(F.col("country") == F.lit(country))
    raw = raw.withColumn("year", tx.year_token("orderDate")).where(F.col("year").isNotNull())
    raw = with_amount(raw).select("msg_id", "region", "country", "itemType", "salesChannel",
                                  "orderPriority", "year", "amount")
    return distinct_messages(raw) if deduplicate else raw


def undated_rejects(feed: DataFrame, country: str | None = None) -> DataFrame:
    """Messages the yearly views leave out: too few fields, or (for the chosen
    country) an orderDate with fewer than three '/'-separated tokens."""
    short = raw_rejects(feed).select("msg_id", "batch_file", F.lit("fields").alias("reason"), "line")
    raw = raw_records(feed, keep=("msg_id", "batch_file", "line"))
    if country is not None:
        raw = raw.where(F.col("country") == F.lit(country))
    undated = raw.where(tx.year_token("orderDate").isNull()).select(
        "msg_id", "batch_file", F.lit("undated").alias("reason"), "line")
    return distinct_messages(short.unionByName(undated))


# ---------------------------------------------------------------- records

def channel_amounts(feed: DataFrame) -> DataFrame:
    raw = raw_records(feed, keep=("msg_id",)).select("msg_id", "unitsSold", "unitCost", "salesChannel")
    return with_amount(distinct_messages(raw)).select("msg_id", "units", "cost", "amount")


def channel_amount_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's channel-discounted amount from units and unit cost, all countries."""
    return channel_amounts(tables.feed(spark, data_dir))


# ---------------------------------------------------------------- grouped sums

def grouped_amounts(dated: DataFrame) -> DataFrame:
    return dated.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("records"),
                                          F.sum("amount").alias("totalAmount"))


def grouped_amount_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounted amount summed by region, country, item, channel, priority and year."""
    return grouped_amounts(dated_amounts(tables.feed(spark, data_dir)))


# ---------------------------------------------------------------- pivots

def item_pivot(dated: DataFrame) -> DataFrame:
    return pivot_map(dated, PIVOT_KEYS, "itemType", "amount", out="amounts")


def sales_item_pivot(spark: SparkSession, data_dir: str, country: str = FOCUS_COUNTRY) -> DataFrame:
    """One country's discounted amounts pivoted by item type, all years merged."""
    return item_pivot(dated_amounts(tables.feed(spark, data_dir), country))


def item_pivot_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item-type pivot for every country."""
    return item_pivot(dated_amounts(tables.feed(spark, data_dir)))


def pivot_explicit_items(spark: SparkSession, data_dir: str, items: list[str] | None = None,
                         country: str = FOCUS_COUNTRY) -> DataFrame:
    """The item pivot with its item types given, so no pass discovers them."""
    dated = dated_amounts(tables.feed(spark, data_dir), country)
    return pivot_listed(dated, PIVOT_KEYS, "itemType", "amount",
                        DEFAULT_PIVOT_ITEMS if items is None else items, out="amounts")


# ---------------------------------------------------------------- histories

def amount_history(dated: DataFrame) -> DataFrame:
    """Yearly sums with the previous and second-previous sums of the item-year group,
    rows ordered by channel then priority (byte order); 0.0 when absent."""
    g = (dated.groupBy(*GROUP_KEYS).agg(F.sum("amount").alias("totalAmount"))
         .withColumnRenamed("year", "orderDate"))
    out = add_lags(g, HISTORY_PARTITION, ["salesChannel", "orderPriority"], "totalAmount",
                   {"pre_totalAmount": 1, "pre_totalAmount_1": 2}, default=0.0)
    return out.select("region", "country", "itemType", "salesChannel", "orderPriority", "orderDate",
                      "totalAmount", "pre_totalAmount", "pre_totalAmount_1")


def sales_amount_history(spark: SparkSession, data_dir: str, country: str = FOCUS_COUNTRY) -> DataFrame:
    """One country's yearly amounts with the two preceding amounts of each item-year group."""
    return amount_history(dated_amounts(tables.feed(spark, data_dir), country))


def amount_history_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly amounts with the two preceding amounts, every country."""
    return amount_history(dated_amounts(tables.feed(spark, data_dir)))


def measure_records(feed: DataFrame, country: str | None = None) -> DataFrame:
    """Dated records whose five measures are decimal numbers, with `measures` as
    array<double> and orderDate replaced by its year; each message once."""
    raw = raw_records(feed, keep=("msg_id",))
    if country is not None:
        raw = raw.where(F.col("country") == F.lit(country))
    ok = F.lit(True)
    for m in MEASURES:
        ok = ok & tx.is_decimal_text(m)
    year = tx.year_token("orderDate")
    raw = raw.where(ok & year.isNotNull()).select(
        "msg_id", "region", "country", "itemType", "salesChannel", "orderPriority",
        year.alias("orderDate"),
        F.array(*[F.col(m).try_cast("double") for m in MEASURES]).alias("measures"))
    return distinct_messages(raw).drop("msg_id")


REVENUE_STEP = 100_000


def measure_history(records: DataFrame) -> DataFrame:
    """Each record with the previous record's measures in its item-year group,
    ordered by channel, priority, then measures element by element.

    Records are not aggregated, so one item-year group can hold a large share of the
    rows. It is cut into runs by channel, priority, prices and steps of revenue, so no
    task gets the whole group (see `lag_previous`)."""
    price, cost, revenue = (F.get("measures", F.lit(i)) for i in range(3))
    runs = [F.col("salesChannel"), F.col("orderPriority"), price, cost, F.floor(revenue / REVENUE_STEP)]
    return lag_previous(records, HISTORY_PARTITION, runs, ["salesChannel", "orderPriority", "measures"],
                        "measures", "pre_measures")


def sales_measure_history(spark: SparkSession, data_dir: str, country: str = FOCUS_COUNTRY) -> DataFrame:
    """One country's records as measure arrays, each with its predecessor's array."""
    return measure_history(measure_records(tables.feed(spark, data_dir), country))


def measure_history_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrays with their predecessors, every country."""
    return measure_history(measure_records(tables.feed(spark, data_dir)))


def measure_deltas(spark: SparkSession, data_dir: str, country: str = FOCUS_COUNTRY) -> DataFrame:
    """Element-wise change of each record's measures against its predecessor."""
    h = sales_measure_history(spark, data_dir, country)
    return h.withColumn("deltas", F.zip_with("measures", "pre_measures", lambda a, b: a - b))


# ---------------------------------------------------------------- year over year, rollup, trend

def year_over_year(grouped: DataFrame) -> DataFrame:
    """Each year's amount against the same group's amount in the calendar year before.

    A lag over the group's years, kept only when it is exactly one year back:
    one window over the small aggregate instead of a self-join.
    """
    keys = ["region", "country", "itemType", "salesChannel", "orderPriority"]
    g = grouped.where(F.col("year").rlike(r"\A[0-9]{4}\z")).select(
        *keys, F.col("year").cast("int").alias("year"), "totalAmount")
    w = Window.partitionBy(*keys).orderBy("year")
    prev = F.lag(F.struct("year", "totalAmount"), 1).over(w)
    g = g.withColumn("_prev", prev)
    prev_amount = F.when(F.col("_prev.year") == F.col("year") - 1, F.col("_prev.totalAmount"))
    g = g.withColumn("prev_amount", prev_amount).withColumn("change", F.col("totalAmount") - F.col("prev_amount"))
    growth = F.when(F.col("prev_amount").isNotNull() & (F.col("prev_amount") != 0) & F.col("totalAmount").isNotNull(),
                    F.col("change") / F.col("prev_amount"))
    return g.select(*keys, "year", "totalAmount", "prev_amount", "change", growth.alias("growth"))


def amount_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of discounted amounts per region, country, item, channel, priority."""
    return year_over_year(grouped_amounts(dated_amounts(tables.feed(spark, data_dir))))


def rollup_amounts(dated: DataFrame) -> DataFrame:
    """Sums at region-country-item, region-country, region and grand-total levels.

    Aggregates to the finest level first, then rolls the small result up.
    """
    base = dated.groupBy("region", "country", "itemType").agg(
        F.count(F.lit(1)).alias("records"), F.sum("amount").alias("totalAmount"))
    r = base.rollup("region", "country", "itemType").agg(
        F.sum("records").alias("records"), F.sum("totalAmount").alias("totalAmount"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return r.select(level.cast("int").alias("level"), "region", "country", "itemType",
                    F.col("records").cast("bigint").alias("records"), "totalAmount")


def amount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounted amounts with region, country and item subtotals and a grand total."""
    return rollup_amounts(dated_amounts(tables.feed(spark, data_dir)))


def forecast(grouped: DataFrame, min_years: int = 3) -> DataFrame:
    """Least-squares line through each (region, country, item)'s yearly amounts,
    extrapolated one year past the last. Uses Spark's regression aggregates."""
    yearly = (grouped.where(F.col("year").rlike(r"\A[0-9]{4}\z"))
              .groupBy("region", "country", "itemType", F.col("year").cast("int").alias("year"))
              .agg(F.sum("totalAmount").alias("amount"))
              .where(F.col("amount").isNotNull()))
    fit = yearly.groupBy("region", "country", "itemType").agg(
        F.count(F.lit(1)).cast("int").alias("years"), F.max("year").alias("last_year"),
        F.regr_slope("amount", "year").alias("slope"),
        F.regr_intercept("amount", "year").alias("_a"))
    return fit.where(F.col("years") >= min_years).select(
        "region", "country", "itemType", "years", "last_year", "slope",
        (F.col("_a") + F.col("slope") * (F.col("last_year") + 1)).alias("forecast"))


def amount_forecast_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line trend of each item's yearly amounts per country, forecast one year on."""
    return forecast(grouped_amounts(dated_amounts(tables.feed(spark, data_dir))))


def approx_amount_quantiles(spark: SparkSession, data_dir: str,
                            quantiles: tuple[float, ...] = (0.25, 0.5, 0.75, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the discounted amount per item type.

    `percentile_approx` is a mergeable sketch with rank error about n/accuracy,
    computed in one partial-aggregated pass.
    """
    feed = tables.feed(spark, data_dir)
    raw = raw_records(feed, keep=("msg_id",)).select("msg_id", "itemType", "unitsSold", "unitCost", "salesChannel")
    amounts = with_amount(distinct_messages(raw)).where(F.col("amount").isNotNull())
    q = amounts.groupBy("itemType").agg(
        F.percentile_approx("amount", list(quantiles), accuracy).alias("_v"))
    qs = F.array(*[F.lit(float(x)) for x in quantiles])
    return q.select("itemType", F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))))


# ---------------------------------------------------------------- DuckDB restatements

CHANNEL_AMOUNT_RECORDS_SQL = RECORDS_SQL + "SELECT msg_id, units, cost, amount FROM amounts"

GROUPED_AMOUNT_ALL_COUNTRIES_SQL = RECORDS_SQL + """
SELECT region, country, itemType, salesChannel, orderPriority, year, count(*) AS records,
       sum(amount) AS totalAmount
FROM amounts WHERE year IS NOT NULL
GROUP BY region, country, itemType, salesChannel, orderPriority, year
"""

_HISTORY_SQL = """
SELECT region, country, itemType, salesChannel, orderPriority, orderDate, totalAmount,
       CASE WHEN rn > 1 THEN lag(totalAmount, 1) OVER w ELSE 0.0 END AS pre_totalAmount,
       CASE WHEN rn > 2 THEN lag(totalAmount, 2) OVER w ELSE 0.0 END AS pre_totalAmount_1
FROM (
  SELECT *, row_number() OVER w AS rn FROM (
    SELECT region, country, itemType, salesChannel, orderPriority, year AS orderDate,
           sum(amount) AS totalAmount
    FROM amounts WHERE year IS NOT NULL {country_filter}
    GROUP BY region, country, itemType, salesChannel, orderPriority, year) g
  WINDOW w AS (PARTITION BY region, country, itemType, orderDate
               ORDER BY salesChannel COLLATE "C", orderPriority COLLATE "C")
) h
WINDOW w AS (PARTITION BY region, country, itemType, orderDate
             ORDER BY salesChannel COLLATE "C", orderPriority COLLATE "C")
"""

AMOUNT_HISTORY_ALL_COUNTRIES_SQL = RECORDS_SQL + _HISTORY_SQL.format(country_filter="")

SALES_AMOUNT_HISTORY_SQL = RECORDS_SQL + _HISTORY_SQL.format(country_filter="AND country = 'India'")

AMOUNT_ROLLUP_SQL = RECORDS_SQL + """
SELECT CAST(3 - grouping(region) - grouping(country) - grouping(itemType) AS INTEGER) AS level,
       region, country, itemType, count(*) AS records, sum(amount) AS totalAmount
FROM amounts WHERE year IS NOT NULL
GROUP BY ROLLUP (region, country, itemType)
"""

AMOUNT_YEAR_OVER_YEAR_SQL = RECORDS_SQL + """
, g AS (
  SELECT region, country, itemType, salesChannel, orderPriority, CAST(year AS INTEGER) AS year,
         sum(amount) AS totalAmount
  FROM amounts WHERE regexp_full_match(year, '[0-9]{4}')
  GROUP BY region, country, itemType, salesChannel, orderPriority, year)
SELECT a.region, a.country, a.itemType, a.salesChannel, a.orderPriority, a.year, a.totalAmount,
       b.totalAmount AS prev_amount, a.totalAmount - b.totalAmount AS change,
       CASE WHEN b.totalAmount IS NOT NULL AND b.totalAmount <> 0 AND a.totalAmount IS NOT NULL
            THEN (a.totalAmount - b.totalAmount) / b.totalAmount END AS growth
FROM g a LEFT JOIN g b
  ON a.region = b.region AND a.country = b.country AND a.itemType = b.itemType
 AND a.salesChannel = b.salesChannel AND a.orderPriority = b.orderPriority AND b.year = a.year - 1
"""


# ---------------------------------------------------------------- file-to-file jobs

def run_pivot_job(spark: SparkSession, feed_path: str, output_dir: str, quarantine_dir: str,
                  country: str | None = FOCUS_COUNTRY) -> list[str]:
    """Write the item pivot as headered CSV (one column per item type) to
    `output_dir`, then the amount history as CSV under `output_dir/pre-data`,
    and the lines left out (too few fields, undated) to `quarantine_dir`.

    The parent folder is written first so the history subfolder survives.
    Returns the item columns written.
    """
    from ledgerline.sinks.files import write_csv_child, write_pivot_csv

    feed = tables.read_feed(spark, feed_path)
    dated = dated_amounts(feed, country).persist()
    try:
        items = write_pivot_csv(item_pivot(dated), PIVOT_KEYS, "amounts", output_dir)
        write_csv_child(amount_history(dated), output_dir, "pre-data")
    finally:
        dated.unpersist()
    undated_rejects(feed, country).write.mode("errorifexists").parquet(quarantine_dir)
    return items


def run_measure_history_job(spark: SparkSession, feed_path: str, output_dir: str, quarantine_dir: str,
                            country: str | None = FOCUS_COUNTRY) -> None:
    """Write the measure history as CSV with both arrays as JSON text (NULL
    arrays as empty fields), and quarantine the lines left out: too few fields,
    undated, or with measures that are not numbers."""
    from ledgerline.sinks.files import arrays_as_json, write_csv

    feed = tables.read_feed(spark, feed_path)
    write_csv(arrays_as_json(measure_history(measure_records(feed, country))), output_dir)
    raw = raw_records(feed, keep=("msg_id", "batch_file", "line"))
    if country is not None:
        raw = raw.where(F.col("country") == F.lit(country))
    ok = tx.all_decimal_text([F.col(m) for m in MEASURES])
    bad = (raw.where(~ok & tx.year_token("orderDate").isNotNull())
           .select("msg_id", "batch_file", F.lit("number").alias("reason"), "line"))
    undated_rejects(feed, country).unionByName(distinct_messages(bad)).write.mode("errorifexists").parquet(quarantine_dir)

AMOUNT_FORECAST_NEXT_YEAR_SQL = RECORDS_SQL + """
SELECT region, country, itemType, CAST(count(*) AS INTEGER) AS years, max(year) AS last_year,
       regr_slope(amount, year) AS slope,
       regr_intercept(amount, year) + regr_slope(amount, year) * (max(year) + 1) AS forecast
FROM (SELECT region, country, itemType, CAST(year AS INTEGER) AS year, sum(amount) AS amount
      FROM amounts WHERE regexp_full_match(year, '[0-9]{4}')
      GROUP BY region, country, itemType, CAST(year AS INTEGER)) y
WHERE amount IS NOT NULL
GROUP BY region, country, itemType
HAVING count(*) >= 3
"""
