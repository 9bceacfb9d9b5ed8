"""Constants shared by the cleaning, merge and report steps."""

# Raw text values that mean "no value" in a landed feed, compared exactly.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Columns a landed file must carry before any of its rows are used.
CUSTOMER_REQUIRED = ("customer_id", "mobile_number")
ORDER_REQUIRED = ("order_id", "mobile_number", "order_date_time")

# Data columns of the two feeds, in output order.
CUSTOMER_DATA_COLUMNS = ("customer_id", "customer_name", "mobile_number", "region", "email")
ORDER_DATA_COLUMNS = (
    "order_id", "mobile_number", "order_date_time", "sku_id", "sku_count", "total_amount",
)

# Columns of the two masters and of the warehouse orders table.
CUSTOMER_MASTER_COLUMNS = ("customer_id", "customer_name", "mobile_number", "region")
ORDER_MASTER_COLUMNS = ORDER_DATA_COLUMNS
WAREHOUSE_ORDER_COLUMNS = ORDER_DATA_COLUMNS + ("customer_id",)

# Key columns: customers merge on customer_id, order lines on (order_id, sku_id).
CUSTOMER_KEY = ("customer_id",)
ORDER_LINE_KEY = ("order_id", "sku_id")
WAREHOUSE_ORDER_KEY = ("order_id",)

# Money is exact decimal; sums widen to this type.
AMOUNT_TYPE = "decimal(18,2)"
SUM_TYPE = "decimal(28,2)"

# Report defaults: trailing window, top-k size and the zone whose wall
# clock defines "now" when no as_of is given.
LOOKBACK_DAYS = 30
DEFAULT_LIMIT = 10
DEFAULT_TZ = "Asia/Kolkata"
UNKNOWN_REGION = "Unknown"

# Masters in the store are split into this many buckets by a hash of their
# key, so a merge rewrites only the buckets its batch touches. The session
# setting tillroll.master.buckets overrides it; pick about one bucket per
# gigabyte of master.
MASTER_BUCKETS = 16
