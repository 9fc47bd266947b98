"""Column names and types shared by every job.

A transaction has 31 fields: ``Time``, the anonymised features ``V1``…``V28``,
``Amount`` and the label ``Class``. The model input is the 29 features
``V1``…``V28`` and ``Amount``, in that order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Anonymised feature columns, in model order.
V_COLUMNS = [f"V{i}" for i in range(1, 29)]

# The 29 model inputs, in the order every model and scaler expects them.
FEATURES = V_COLUMNS + ["Amount"]

# Every numeric field of a transaction except the label.
NUMERIC_FIELDS = ["Time"] + FEATURES

# The 31 fields of a conformed transaction, in archive order.
TRANSACTION_FIELDS = NUMERIC_FIELDS + ["Class"]

LABEL = "Class"

# Columns that are never features, even though they sit beside them.
NON_FEATURES = ("Time", "Class")

# Lake partition column: the processing hour, formatted as below.
INGEST_HOUR = "ingest_hour"
INGEST_HOUR_FORMAT = "yyyy-MM-dd--HH"

# Provenance of a lake row: where its message sat in the topic.
SOURCE_PARTITION = "source_partition"
SOURCE_OFFSET = "source_offset"

# Default amount above which the rule raises an alert.
AMOUNT_THRESHOLD = 2000.0

HISTORY_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in NUMERIC_FIELDS]
    + [T.StructField("Class", T.IntegerType())]
)

LAKE_SCHEMA = T.StructType(
    list(HISTORY_SCHEMA.fields) + [T.StructField(INGEST_HOUR, T.StringType())]
)

# The shape a Kafka source gives, and the shape of a captured topic table.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)
