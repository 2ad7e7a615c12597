"""loadwright: warehouse-loading jobs written as Spark DataFrame plans.

Three families of jobs live here:

* schema discovery over ragged JSON exports, landing them as all-text tables;
* a calendar dimension with UK and US holidays and an unknown member;
* audited incremental loads kept in an append-only task ledger, with
  high-water marks, row-count reconciliation and a failure log.

Operators (``loadwright.operators``) are DataFrame in, DataFrame out. Jobs
(``loadwright.plans``) read tables from a warehouse folder, compose the
operators and write their results. Streaming variants live in
``loadwright.streaming``.
"""

__version__ = "0.1.0"
