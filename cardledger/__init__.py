"""Card-transaction warehouse and fraud analytics on Spark.

Repairs and loads exports of cardholders, cards and transactions; masks card numbers and keeps
a separate vault; loads transactions incrementally with duplicate quarantine, late-data upserts
and version history; and reports cards used in different cities within 24 hours and cards used
after expiry. Every job is a DataFrame plan over Parquet.
"""

__version__ = "0.1.0"
