"""Column groups, declared schemas and status codes shared by all operators."""

from pyspark.sql import types as T

# Partition coordinates, group-scoped partition keys, record coordinates and range keys.
TP = ["topic", "partition"]
GTP = ["group_id", "topic", "partition"]
COORD = ["topic", "partition", "offset"]
GCOORD = ["group_id", "topic", "partition", "offset"]
RK = ["group_id", "topic", "partition", "from_offset", "until_offset"]

# Ledger statuses.
PENDING = 0
IN_FLIGHT = 1
DONE = 2
VALID_STATUSES = (PENDING, IN_FLIGHT, DONE)

HEADER = T.StructType([
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.BinaryType(), True),
])

LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestamp_type", T.IntegerType(), True),
    T.StructField("headers", T.ArrayType(HEADER, True), True),
])

OFFSETS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("committed_offset", T.LongType(), True),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("from_offset", T.LongType(), True),
    T.StructField("until_offset", T.LongType(), True),
    T.StructField("status", T.IntegerType(), True),
])

DECODED_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])

OFFSET_COLUMNS = [f.name for f in OFFSETS_SCHEMA.fields]
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
