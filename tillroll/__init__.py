"""tillroll: retail sales analytics on Spark.

A three-table retail warehouse (customers, products, order lines) with
validated CSV loads, and the analyses, reports and dashboard tables built on
it, all as lazy DataFrame functions over Spark's own operators.

Subpackages:

- ``functions``: column expressions for the business rules, dates and exact
  rounding.
- ``sources``: table schemas, warehouse readers, the CSV upload validator and
  a small versioned table layout that makes every overwrite all-or-nothing.
- ``operators``: the analyses, reports, dashboard calculations and data
  quality checks.
- ``plans``: multi-step jobs (loads, full refresh, strict load, warehouse
  build, dashboard refresh, full analysis run).
- ``streaming``: incremental ingestion of sales files and a continuously
  maintained monthly sales table.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
