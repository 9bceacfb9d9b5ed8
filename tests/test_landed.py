import datetime as dt

import pytest

SCHEMA = "file_name string, kind string, arrived_at timestamp_ntz, n_bytes bigint, body string"
T = dt.datetime(2025, 1, 2)

# Made-up landed files: a CSV with a byte-order mark, CRLF, reordered columns,
# a quoted name holding a comma and a quote, an empty field and a repeated
# line; one CSV lacking a required column; two XML files, one made ill-formed
# on purpose by a comment containing '--'.
CSV_OK = ("\ufeffmobile_number,customer_id,region,customer_name\r\n"
          "600 1,C1,north,\"o'brien, \"\"jr\"\"\"\r\n"
          ",C2,,Ann\r\n"
          "\r\n"
          "600 1,C1,north,\"o'brien, \"\"jr\"\"\"")
CSV_BAD = "customer_id,customer_name\nC9,Zed\n"
XML_OK = ("<orders>\n  <!-- fine -->\n  <order><order_id>007</order_id><mobile_number>1</mobile_number>"
          "<order_date_time>2025-01-01T00:00:00</order_date_time><sku_id>S&amp;1</sku_id>"
          "<sku_count>1</sku_count><total_amount> 5 </total_amount></order>\n"
          "  <order><order_id>008</order_id><mobile_number>2</mobile_number>"
          "<order_date_time>2025-01-01</order_date_time></order>\n</orders>")
XML_BAD = ("<orders>\n  <!-- -- broken -- -->\n  <order><order_id>009</order_id><mobile_number>3"
           "</mobile_number><order_date_time>2025-01-01</order_date_time></order>\n</orders>")


@pytest.fixture()
def files(spark):
    rows = [("landing/customers_a.csv", "customers", CSV_OK), ("landing/customers_b.csv", "customers", CSV_BAD),
            ("landing/orders_a.xml", "orders", XML_OK), ("landing/orders_b.xml", "orders", XML_BAD)]
    return spark.createDataFrame([(f, k, T, len(b.encode()), b) for f, k, b in rows], SCHEMA)


def test_upsert_statement():
    from tillroll.sources.jdbc import hash_range_predicates, upsert_statement
    sql = upsert_statement("customers", "customers_stage",
                           ["customer_id", "customer_name", "region"], ["customer_id"])
    assert sql == ("INSERT INTO customers (customer_id, customer_name, region) SELECT customer_id, "
                   "customer_name, region FROM customers_stage ON DUPLICATE KEY UPDATE "
                   "customer_name = VALUES(customer_name), region = VALUES(region)")
    assert len(hash_range_predicates("order_id", 4)) == 4


ORDER = ("<order><order_id>1</order_id><mobile_number>2</mobile_number>"
         "<order_date_time>2025-01-01</order_date_time></order>")
