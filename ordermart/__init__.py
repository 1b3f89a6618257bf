"""ordermart: a Spark-native warehouse and report suite for food-delivery orders.

Raw order files are staged with lineage, checked against data-quality rules,
merged into a star schema (customers, restaurants, menu items, calendar and an
order fact) and reported on, all with DataFrame, Spark SQL and Structured
Streaming operations.  Every operator is a function from DataFrames to a
DataFrame; I/O happens only in ``ordermart.sources`` and ``ordermart.plans``.
"""

__version__ = "0.1.0"
