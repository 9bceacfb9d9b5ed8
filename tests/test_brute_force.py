"""Queries without reference SQL, checked against brute-force versions on the real tables."""

import csv
import io
import os
import re
import xml.etree.ElementTree as ET

import pytest

from tillroll import jobs

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "mobile_number", "region", "email"]
ORDER_COLUMNS = ["order_id", "mobile_number", "order_date_time", "sku_id", "sku_count", "total_amount"]


def _bodies(spark, tables, kind):
    files = spark.read.parquet(os.path.join(tables, "landed_files.parquet"))
    return [(r.file_name, r.arrived_at, r.body)
            for r in files.where(f"kind = '{kind}'").collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_csv_files_match_python_csv(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    expected = []
    for name, arrived, body in _bodies(spark, tables, "customers"):
        text = body[1:] if body.startswith("\ufeff") else body
        lines = [ln for ln in re.split(r"\r?\n", text)]
        header = next(csv.reader([lines[0]]))
        if "customer_id" not in header or "mobile_number" not in header:
            continue
        data = [ln for ln in lines[1:] if ln.strip() != ""]
        for i, row in enumerate(csv.reader(io.StringIO("\n".join(data)))):
            rec = dict(zip(header, row))
            expected.append((name, arrived, i + 1, *[rec.get(c) or None for c in CUSTOMER_COLUMNS]))
    got = [tuple(r) for r in jobs.parse_customer_csv_files(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recovered_xml_matches_python_xml(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    expected = []
    for name, _, body in _bodies(spark, tables, "orders"):
        root = ET.fromstring(re.sub(r"(?s)<!--.*?-->", "", body))
        for i, order in enumerate(root.findall("order")):
            values = []
            for c in ORDER_COLUMNS:
                el = order.find(c)
                values.append(None if el is None else "".join(el.itertext()))
            expected.append((name, i + 1, *values))
    got = [tuple(r) for r in jobs.recover_order_xml_files(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
