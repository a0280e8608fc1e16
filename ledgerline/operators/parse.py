"""Parsing delivered messages into raw and typed sales records.

Parsing is one narrow projection (no shuffle). Deduplication by msg_id is a
separate step. Jobs that keep few columns or rows place `distinct_messages` after
their filters and projections, so the shuffle carries only what they keep: copies
of a message are identical rows, so filtering before deduplicating is exact. Jobs
that keep whole records drop repeats first, with `delivered_once`: a line is
smaller than the fields it is split into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import text as tx
from ledgerline.schema import MEASURES, RAW_FIELDS

N_FIELDS = len(RAW_FIELDS)

# Reasons a message fails the typed load, in the order they are checked.
REJECT_REASONS = ["null", "blank", "fields", "order_id", "number"]


def distinct_messages(df: DataFrame) -> DataFrame:
    """Keep one row per msg_id.

    Copies of a message are identical rows, and every column here is a
    deterministic function of the row, so distinct rows are distinct messages.
    `distinct` is a hash aggregate on the kept columns with a map-side partial
    step: a message delivered many times collapses before the shuffle, and no
    sort is needed (unlike keeping the first of each msg_id's string columns).
    """
    return df.distinct()


def delivered_once(feed: DataFrame) -> DataFrame:
    """One delivery of every message, before its line is parsed.

    `distinct` would hold every record of a scan task in memory to find its few repeats.
    Here scan tasks only pass lines on, and copies meet in a sort, which can spill and
    whose tasks keep their size as the feed grows.
    """
    return feed.repartition("msg_id").dropDuplicates(["msg_id"])


def with_fields(feed: DataFrame) -> DataFrame:
    """Add `_fields`: the line without one trailing CR, split on every comma."""
    return feed.withColumn("_fields", tx.split_fields(tx.strip_cr("line")))


def reject_reason(line: Column, fields: Column) -> Column:
    """First failed check of the typed load, or NULL when the line loads."""
    body = tx.strip_cr(line)

    def field(name: str) -> Column:
        return fields.getItem(RAW_FIELDS.index(name))

    bad_number = ~tx.all_decimal_text([field(m) for m in MEASURES])
    return (
        F.when(line.isNull(), F.lit("null"))
        .when(tx.is_blank(body), F.lit("blank"))
        .when(F.size(fields) < N_FIELDS, F.lit("fields"))
        .when(~tx.is_integer_text(field("orderID")), F.lit("order_id"))
        .when(bad_number, F.lit("number"))
    )


def _field_columns(fields: Column) -> list[Column]:
    return [fields.getItem(i).alias(name) for i, name in enumerate(RAW_FIELDS)]


def keep_where(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """Rows meeting `condition`, projected to `columns`, in one generator step.

    A plain filter over the split fields would be pushed below the projection
    that splits the line, and the split would then run once per field the
    condition reads. Emitting a one-element array only for passing rows keeps
    the split to one evaluation per line.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def raw_records(feed: DataFrame, keep: tuple[str, ...] = ("msg_id", "batch_file", "sent_at")) -> DataFrame:
    """Lines with at least 14 fields, as 14 text columns. Extra fields are ignored.

    Not deduplicated: see `distinct_messages`.
    """
    f = with_fields(feed)
    ok = F.col("line").isNotNull() & (F.size("_fields") >= N_FIELDS)
    return keep_where(f, ok, [F.col(k) for k in keep] + _field_columns(F.col("_fields")))


def raw_rejects(feed: DataFrame) -> DataFrame:
    """Messages that cannot be split into 14 fields (NULL, empty or short lines)."""
    f = with_fields(feed)
    bad = F.col("line").isNull() | (F.size("_fields") < N_FIELDS)
    return keep_where(f, bad, [F.col(c) for c in feed.columns])



def _typed(fields: list[Column]) -> list[Column]:
    out = []
    for name, c in zip(RAW_FIELDS, fields):
        if name == "orderID":
            out.append(c.try_cast("bigint").alias(name))
        elif name in MEASURES:
            out.append(c.try_cast("double").alias(name))
        else:
            out.append(c.alias(name))
    return out + [F.lit(0.0).alias("total")]


def classified(feed: DataFrame) -> DataFrame:
    """Feed rows with `_fields` and `reason` (NULL when the line loads)."""
    f = with_fields(feed)
    return f.withColumn("reason", reject_reason(F.col("line"), F.col("_fields")))


def typed_records(feed: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Typed sales records of every line that passes the checks. Not deduplicated."""
    f = with_fields(feed)
    ok = reject_reason(F.col("line"), F.col("_fields")).isNull()
    fields = [F.col("_fields").getItem(i) for i in range(N_FIELDS)]
    return keep_where(f, ok, [F.col(k) for k in keep] + _typed(fields))


def replayed_records(rejected: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Typed records of rejected lines that load once quoted fields are honoured.

    Commas inside quotes stay in their field; in the measures they separate thousands and are
    removed. Lines that still fail give no row. Not deduplicated."""
    measures = [RAW_FIELDS.index(m) for m in MEASURES]
    fields = F.transform(tx.split_quoted_fields(tx.strip_cr("line")),
                         lambda x, i: F.when(i.isin(*measures), F.replace(x, F.lit(","), F.lit(""))).otherwise(x))
    f = rejected.withColumn("_fields", fields)
    ok = reject_reason(F.col("line"), F.col("_fields")).isNull()
    return keep_where(f, ok, [F.col(k) for k in keep] + _typed([F.col("_fields").getItem(i) for i in range(N_FIELDS)]))


def classified_records(lines: DataFrame) -> DataFrame:
    """Every line with its typed record, or with the `reason` why it has none and NULL fields."""
    c = classified(lines)
    fields = [F.when(F.col("reason").isNull(), F.get("_fields", F.lit(i))) for i in range(N_FIELDS)]
    return c.select(*lines.columns, "reason", *_typed(fields))


def quarantine(feed: DataFrame) -> DataFrame:
    """Messages the typed load rejects, with the first failing check. Not deduplicated."""
    c = classified(feed)
    return keep_where(c, F.col("reason").isNotNull(),
                      [F.col("msg_id"), F.col("batch_file"), F.col("reason"), F.col("line")])
