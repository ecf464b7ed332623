"""wardflow: a Spark warehouse for village water-service monitoring.

It turns raw field-survey submissions and nested billing documents into
deduplicated fact and dimension tables, reconciles charges, payments and
expenses by month, tracks which wards report, scores field users over a
trailing period and checks the quality of the results.

Packages:
  sources    explicit input schemas and readers for the raw tables
  functions  reusable Column expressions (JSON, time, keys, labels)
  operators  DataFrame -> DataFrame table builders
  plans      jobs over a folder of raw tables, builds that write tables
  streaming  incremental versions of the dedup, ledger and supply jobs
"""

__version__ = "0.1.0"
