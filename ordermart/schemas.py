"""Column lists, widths and table schemas of the staging area and the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 business columns of a raw order row, in file order.
ORDER_COLUMNS = [
    "order_id", "customer_name", "customer_email", "customer_phone",
    "restaurant_name", "restaurant_city", "food_item", "category",
    "quantity", "unit_price", "total_amount", "order_date", "delivery_date",
    "order_status", "payment_method", "delivery_address", "driver_name", "rating",
]

# Lineage columns every staged row carries.
LINEAGE_COLUMNS = ["source_file", "line_no", "received_at"]

# Staging column widths in characters, as the staging table declares them.
STAGING_WIDTHS = {
    "order_id": 20, "customer_name": 100, "customer_email": 150, "customer_phone": 30,
    "restaurant_name": 100, "restaurant_city": 100, "food_item": 100, "category": 50,
    "quantity": 10, "unit_price": 20, "total_amount": 20, "order_date": 30,
    "delivery_date": 30, "order_status": 30, "payment_method": 50,
    "delivery_address": 255, "driver_name": 100, "rating": 5,
}

# The three order statuses the business knows.
ORDER_STATUSES = ["Delivered", "Cancelled", "Pending"]

# Job names and statuses of the audit log.
STAGING_JOB = "load_staging"
REFRESH_JOB = "sp_run_full_etl"
JOB_STATUSES = ["STARTED", "SUCCESS", "FAILED"]

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)
MONEY_AVG = T.DecimalType(14, 2)

RAW_FEED = T.StructType(
    [T.StructField(c, T.StringType()) for c in ORDER_COLUMNS]
    + [T.StructField("source_file", T.StringType(), False),
       T.StructField("line_no", T.IntegerType(), False),
       T.StructField("received_at", T.TimestampNTZType(), False)]
)

STAGING = T.StructType(
    [T.StructField(c, T.StringType()) for c in ORDER_COLUMNS]
    + [T.StructField("source_file", T.StringType()),
       T.StructField("line_no", T.IntegerType()),
       T.StructField("received_at", T.TimestampNTZType()),
       T.StructField("batch_id", T.LongType()),
       T.StructField("seq", T.LongType()),
       T.StructField("load_timestamp", T.TimestampNTZType()),
       T.StructField("is_processed", T.IntegerType())]
)

JOB_LOG = T.StructType([
    T.StructField("job_id", T.LongType(), False),
    T.StructField("job_name", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("rows_processed", T.IntegerType()),
    T.StructField("start_time", T.TimestampNTZType(), False),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

CUSTOMER_DIM = T.StructType([
    T.StructField("customer_key", T.LongType(), False),
    T.StructField("customer_name", T.StringType(), False),
    T.StructField("customer_email", T.StringType(), False),
    T.StructField("customer_phone", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

RESTAURANT_DIM = T.StructType([
    T.StructField("restaurant_key", T.LongType(), False),
    T.StructField("restaurant_name", T.StringType(), False),
    T.StructField("restaurant_city", T.StringType(), False),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

FOOD_ITEM_DIM = T.StructType([
    T.StructField("food_item_key", T.LongType(), False),
    T.StructField("food_item", T.StringType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("created_at", T.TimestampNTZType()),
])

DATE_DIM = T.StructType([
    T.StructField("date_key", T.IntegerType(), False),
    T.StructField("full_date", T.DateType(), False),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("day_num", T.IntegerType()),
    T.StructField("week_num", T.IntegerType()),
    T.StructField("month_num", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter_num", T.IntegerType()),
    T.StructField("year_num", T.IntegerType()),
    T.StructField("is_weekend", T.IntegerType()),
])

ORDER_FACT = T.StructType([
    T.StructField("order_key", T.LongType(), False),
    T.StructField("source_order_id", T.StringType(), False),
    T.StructField("customer_key", T.LongType(), False),
    T.StructField("restaurant_key", T.LongType(), False),
    T.StructField("food_item_key", T.LongType(), False),
    T.StructField("order_date_key", T.IntegerType()),
    T.StructField("delivery_date_key", T.IntegerType()),
    T.StructField("quantity", T.IntegerType(), False),
    T.StructField("unit_price", MONEY, False),
    T.StructField("total_amount", MONEY, False),
    T.StructField("order_status", T.StringType(), False),
    T.StructField("payment_method", T.StringType()),
    T.StructField("delivery_address", T.StringType()),
    T.StructField("driver_name", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("load_timestamp", T.TimestampNTZType()),
])

FACT_COLUMNS = [f.name for f in ORDER_FACT.fields]
# Fact columns fixed by the first load of an order, and those later news overwrites.
FACT_FIXED = ["customer_key", "restaurant_key", "food_item_key", "order_date_key",
              "quantity", "unit_price", "total_amount", "payment_method", "delivery_address"]
FACT_MUTABLE = ["order_status", "delivery_date_key", "driver_name", "rating"]

# Warehouse table names as the given folders hold them.
CUSTOMERS = "customer_dim"
RESTAURANTS = "restaurant_dim"
FOOD_ITEMS = "food_item_dim"
FACTS = "order_facts"
CALENDAR = "dim_date"
FEED = "order_feed"
FEED_FILES = "feed_files"
DROPS = "order_drops"
JOBS = "job_log"
