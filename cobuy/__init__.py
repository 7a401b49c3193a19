"""cobuy: analytics and batch jobs for a collective-purchase (group-buy) platform on Spark.

Members pool orders for a supplier's product in a group-buy until its target
quantity is reached. The raw exports are change logs (one row per saved
version of a key); every job first reduces them to current rows and then
expresses its work as DataFrame joins, aggregations and windows.
"""

__all__ = ["sources", "operators", "functions", "plans", "streaming", "jobs"]
