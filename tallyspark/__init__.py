"""tallyspark: banking analytics on Apache Spark.

Loads customer, account, transaction-code and transaction extracts into typed
tables, audits their integrity, and computes customer profiles, engagement and
value segments, churn candidates, cash-flow trends and channel, regional,
loan-book and flat-ledger reports. Every analysis is a DataFrame function built
from Spark's own expressions, so Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
