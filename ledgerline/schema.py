"""Column names and schemas shared by every job."""

from pyspark.sql import types as T

# The fourteen positional fields of a delivered sales line, in file order.
RAW_FIELDS = [
    "region",
    "country",
    "itemType",
    "salesChannel",
    "orderPriority",
    "orderDate",
    "orderID",
    "shipDate",
    "unitsSold",
    "unitPrice",
    "unitCost",
    "totalRevenue",
    "totalCost",
    "totalProfit",
]

# The five money measures of a record, in the order they are packed into arrays.
MEASURES = ["unitPrice", "unitCost", "totalRevenue", "totalCost", "totalProfit"]

# Typed sales record: the raw fields with the id and measures converted,
# plus the rule-computed total.
TYPED_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType() if name == "orderID" else
                      T.DoubleType() if name in MEASURES else T.StringType())
        for name in RAW_FIELDS
    ]
    + [T.StructField("total", T.DoubleType())]
)
TYPED_FIELDS = [f.name for f in TYPED_SCHEMA.fields]

# One delivered message.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("batch_file", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# One stored version of one cell in the wide-column order store.
CELLS_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.BinaryType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)

ASSIGNMENT_TYPE = T.ArrayType(
    T.StructType(
        [T.StructField("target", T.StringType()), T.StructField("expression", T.StringType())]
    )
)

# A rule catalog row: a rule set version holds rules ordered by position.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("rule_set", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("assignments", ASSIGNMENT_TYPE),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("note", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# The order threshold of the built-in rule: orders strictly above it get a total.
ORDER_ID_THRESHOLD = 897751939
