"""batchledger: inventory and reconciliation of an image collection on Spark.

The library turns the listing text of a cloud object store and the directory
walk of several archive mounts into per-batch detail tables, reconciles the
copies of every capture batch across both stores, and reports backlog,
archive gaps and storage totals.  Every step is a DataFrame transformation;
nothing is collected to the Spark driver.
"""

from batchledger.rules import DEFAULT_AS_OF, Rules

__all__ = ["DEFAULT_AS_OF", "Rules"]
