"""shopline: a retail ELT pipeline on Spark.

Landed CSV and JSON Lines exports are loaded into raw tables with lineage,
cleaned and deduplicated into staging models, modelled into customer, product
and order marts, and reported as revenue, product, segment and clickstream
KPIs. Quality rules flag bad rows, a Structured Streaming job audits newly
loaded orders, snapshots can be restored to their state before a delete, and
usage reports read the warehouse's own history tables.
"""

__version__ = "0.1.0"
