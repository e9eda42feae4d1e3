"""Fixed schemas of the tables this library reads and writes.

Nothing is inferred from data: raw exports are read as text with a fixed
schema, and every typed table has the schema given here.
"""

from pyspark.sql import types as T

# The 21 positional fields of a point-of-sale export line, in file order.
RAW_FIELDS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode",
    "customer_id", "customer_name", "segment", "country", "city", "state",
    "postal_code", "region", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "discount", "profit",
)

# One row per physical line of a landed export file.
EXPORT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

# The eight typed columns of a sales fact row.
FACT_COLUMNS = (
    "Row_ID", "Order_ID", "Order_Date", "Ship_Date",
    "Sales", "Quantity", "Profit", "Profit_Margin",
)

FACT = T.StructType([
    T.StructField("Row_ID", T.StringType()),
    T.StructField("Order_ID", T.StringType()),
    T.StructField("Order_Date", T.DateType()),
    T.StructField("Ship_Date", T.DateType()),
    T.StructField("Sales", T.DoubleType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("Profit", T.DoubleType()),
    T.StructField("Profit_Margin", T.DoubleType()),
])

# The fact table as stored: the eight typed columns plus the load time.
FACT_TABLE = T.StructType(FACT.fields + [T.StructField("loaded_at", T.TimestampNTZType())])

# Reported monthly totals per store series.
MONTHLY_SERIES = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("month", T.DateType()),
    T.StructField("total_sales", T.DoubleType()),
])
