"""Streams of raw files and of order feeds give the same tables as one batch."""

from tillroll import jobs
from tillroll.operators.audits import late_lines
from tillroll.plans.ingest import  ingest_landed
from tillroll.sources.tables import read_table

# Made-up files: two customer files (one without a phone column) and two order files,
# the second with a comment that makes it ill-formed.
FILES = {
    "c1.csv": "customer_id,mobile_number,region\nC1,1,north\n",
    "o1.xml": "<orders><order><order_id>O1</order_id><mobile_number>1</mobile_number>"
              "<order_date_time>2025-01-01</order_date_time><total_amount>5</total_amount></order></orders>",
    "c2.csv": "customer_id,region\nC2,south\n",
    "o2.xml": "<orders><!-- a -- b --><order><order_id>O1</order_id><mobile_number>1</mobile_number>"
              "<order_date_time>2025-01-02</order_date_time><total_amount>7</total_amount></order></orders>",
}


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_late_lines_stream_equals_the_batch(spark, data_root):
    folder = f"{data_root}/sf0.01"
    streamed = jobs.stream_late_line_alerts(spark, folder)
    batch = late_lines(jobs.clean_order_feed(spark, folder), read_table(spark, folder, "order_file_senders"))
    assert streamed.columns == batch.columns
    assert streamed.count() > 0 and same(streamed, batch)
