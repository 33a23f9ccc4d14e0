"""tillroll: retail sales reporting on Spark.

The dense weekly report of net sales and units per product attributes, store
channel and week (``tillroll.operators.report.weekly_sales``), its variants,
trends, data-quality checks, drop-file ingestion (batch and streaming) and
models. ``tillroll.plans.queries`` exposes every query as a function of a
session and a folder of Parquet tables.
"""

__version__ = "0.1.0"
