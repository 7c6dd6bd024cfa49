"""tillbook: point-of-sale cleaning, auditing and reporting on Spark.

The library turns a coffee-shop chain's raw till data (customers, a price
list, receipts whose items are free text, and a loyalty-points ledger) into
clean line items, reconciles recorded payments with the price list, audits
and repairs loyalty points, and answers the usual sales questions.

Layout:

* ``sources``   - declared schemas, table readers and writers (versioned stores).
* ``functions`` - column expressions: name normalization, flag rules, item
  parsing patterns, naming rules, points arithmetic.
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, line items,
  dense ids, sales, reconciliation, loyalty, reports, approximate answers).
* ``plans``     - ready-made queries taking ``(spark, base_dir)`` and the two
  end-to-end jobs (staged audit, in-place repair) plus incremental refreshes.
* ``streaming`` - Structured Streaming versions of the ingest and live reports.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
