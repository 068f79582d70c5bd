"""Declared schemas of the input tables and of the saved segment table.

Inputs are always read under these schemas, never inferred, so a file whose
columns do not fit fails the read instead of silently changing types.
"""

from pyspark.sql import types as T

PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("final_price", T.LongType()),
        T.StructField("message_id", T.IntegerType()),
        T.StructField("promotion_id", T.StringType()),
        T.StructField("payment_id", T.IntegerType()),
    ]
)

PAYMENT_COLUMNS = [f.name for f in PAYMENTS_SCHEMA.fields]

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_number", T.LongType()),
        T.StructField("product_group", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("online_offline", T.StringType()),
    ]
)

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]
)

METHODS_SCHEMA = T.StructType(
    [
        T.StructField("method_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]
)

SEGMENTS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.LongType()),
        T.StructField("r_rank", T.DoubleType()),
        T.StructField("f_rank", T.DoubleType()),
        T.StructField("m_rank", T.DoubleType()),
        T.StructField("r_tier", T.IntegerType()),
        T.StructField("f_tier", T.IntegerType()),
        T.StructField("m_tier", T.IntegerType()),
        T.StructField("rfm_score", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]
)
