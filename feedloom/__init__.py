"""feedloom: feed reconciliation on Spark.

Reads business data feeds (flat and nested XML exports, or records already
scanned into tables), types and validates their records, quarantines the bad
ones, and computes the inserts, updates and deletes that bring stored tables
in line with full or partial snapshots. Prices and stock levels propagate
through a shop catalogue, stock movements are logged, and every run is
recorded in a ledger. All of it is expressed as DataFrame operators that run
in batch or from a Structured Streaming inbox.
"""

__version__ = "0.1.0"
