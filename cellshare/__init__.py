"""cellshare: attribute mobile data usage to cells and clock half hours on Spark.

Given position reports (which cell a user entered, and when) and completed data
flows (start, end, bytes), the jobs match each flow to the cells its user passed
through, cut it at every move and every half hour, and share its bytes by
duration with a running total per flow. The building blocks (bounded keyed
history, as-of join, interval splitting, pro-rata allocation) are reusable
DataFrame functions.
"""

__version__ = "0.1.0"
