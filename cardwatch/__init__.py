"""Card-transaction screening on Spark.

Parses and validates JSON transaction messages, raises alerts from an amount
rule and from random-forest models, archives the message stream to an hourly
partitioned Parquet lake, and samples, scales, trains and retrains the models.
Everything runs as DataFrame, Structured Streaming and MLlib work.
"""

__version__ = "0.1.0"
