"""Declared schemas of the raw inputs, the change sets and the stored tables.

Nothing is ever inferred: every read names its schema, and every written
table is cast to its schema first.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)   # a unit price
TOTAL = T.DecimalType(18, 2)   # a line or order total

# --- raw delimited-file contents: every field as text, plus its position ---
PRODUCT_FILE = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("app", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

CUSTOMER_FILE = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("birth_date", T.StringType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

ORDER_FILE = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

ORDER_UNIT_FILE = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
])

# --- row images carried by change sets and admission units ---
PRODUCT_ROW = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("app", T.StringType()),
    T.StructField("price", MONEY),
])

CUSTOMER_ROW = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("zip", T.IntegerType()),
])

ORDER_ROW = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
])

LINE_ROW = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
])


def change_schema(row: T.StructType) -> T.StructType:
    """The shape shared by all change sets."""
    return T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("before", row),
        T.StructField("after", row),
    ])


TXN_ROWS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("customer_row", CUSTOMER_ROW),
    T.StructField("order_row", ORDER_ROW),
    T.StructField("line_row", LINE_ROW),
])

RAW_TABLES = {
    "product_file": PRODUCT_FILE,
    "customer_file": CUSTOMER_FILE,
    "order_file": ORDER_FILE,
    "order_unit_file": ORDER_UNIT_FILE,
    "product_changes": change_schema(PRODUCT_ROW),
    "customer_changes": change_schema(CUSTOMER_ROW),
    "order_changes": change_schema(ORDER_ROW),
    "line_changes": change_schema(LINE_ROW),
    "txn_rows": TXN_ROWS,
}

# Key columns of each change set's row image.
CHANGE_KEYS = {
    "product_changes": ["product_id"],
    "customer_changes": ["customer_id"],
    "order_changes": ["order_id"],
    "line_changes": ["order_id", "product_id"],
}

# --- stored tables ---
ZIP = T.StructType([
    T.StructField("zip", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
])

CUSTOMER = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("zip", T.IntegerType()),
])

PRODUCT = PRODUCT_ROW

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("total_price", TOTAL),
])

ORDER_LINE = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("total_price", TOTAL),
])

PRODUCT_SUMMARY = T.StructType([
    T.StructField("app", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customers", T.StringType()),
])

# How many lines a buyer name has of a product.
BUYER_COUNT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("lines", T.LongType()),
])

# How often a word occurs in a product's buyer list.
WORD_INDEX = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("occurrences", T.LongType()),
])

PRICE_HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("change_time", T.TimestampType()),
    T.StructField("old_price", MONEY),
    T.StructField("new_price", MONEY),
])

# A stretch of changes over which a product holds one price.
PRICE_PERIOD = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("from_seq", T.LongType()),
    T.StructField("to_seq", T.LongType()),
    T.StructField("from_time", T.TimestampType()),
    T.StructField("to_time", T.TimestampType()),
    T.StructField("price", MONEY),
])

# Changes, stored under each product or order that they touch.
PRODUCT_LOG = T.StructType([T.StructField("product_id", T.LongType()), *change_schema(PRODUCT_ROW)])
LINE_LOG = T.StructType([T.StructField("order_id", T.LongType()), *change_schema(LINE_ROW)])

# How many lines of the first load name a product.
SOLD_PRODUCT = T.StructType([T.StructField("product_id", T.LongType()), T.StructField("lines", T.LongType())])

# Whether a product exists, and at what price, after a change.
PRICE_STATE = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("state", T.StructType([T.StructField("exists", T.BooleanType()), T.StructField("price", MONEY)])),
])

# What line changes made in one hour add to units and revenue.
HOURLY_SALES = T.StructType([
    T.StructField("hour", T.TimestampType()),
    T.StructField("changes", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("revenue", TOTAL),
])

REJECTS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("reason", T.StringType()),
])

STORED_TABLES = {
    "zip": ZIP,
    "customer": CUSTOMER,
    "product": PRODUCT,
    "orders": ORDERS,
    "order_line": ORDER_LINE,
    "product_summary": PRODUCT_SUMMARY,
    "buyer_count": BUYER_COUNT,
    "word_index": WORD_INDEX,
    "price_history": PRICE_HISTORY,
    "price_period": PRICE_PERIOD,
    "price_change": PRICE_HISTORY,
    "product_name": T.StructType([T.StructField("start", T.StringType()), *PRODUCT_ROW]),
    "price_state": PRICE_STATE,
    "product_log": PRODUCT_LOG,
    "line_log": LINE_LOG,
    "sold_product": SOLD_PRODUCT,
    "first_orders": ORDERS,
    "order_hour": T.StructType([T.StructField("order_id", T.LongType()), *HOURLY_SALES]),
    "hourly_sales": HOURLY_SALES,
    "rejects": REJECTS,
}
