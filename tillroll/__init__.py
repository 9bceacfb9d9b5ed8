"""tillroll: customer and order-line analytics on Apache Spark.

Daily customer CSV and order XML feeds are cleaned, merged into two
keep-last master tables, loaded into an order-keyed warehouse, and
reported on through four KPIs (repeat customers, monthly order trend,
regional revenue, top spenders). Every step is a DataFrame transformation
that Spark plans and distributes; I/O happens only at the edges.
"""

__version__ = "0.1.0"
