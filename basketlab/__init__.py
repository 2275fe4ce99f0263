"""basketlab: grocery order analytics as composable Spark DataFrame jobs.

The package keeps a product catalog current from JSON feed documents, unpacks
order baskets from a store database and CSV export files, matches each item
to the catalog (exactly, or by a distributed fuzzy join), and derives customer
categories and recency segments from the fact table.

Layout:
    functions  column expressions (text keys, number cleaning, labels)
    sources    readers for feeds, CSV exports, the store table, warehouse tables
    operators  DataFrame -> DataFrame building blocks
    plans      named jobs and reports that read tables from a folder
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
