"""riskfold: a Spark-native credit exposure and query-evidence engine.

The library computes exposure at default, allocated collateral, discounted
recoveries and loss given default per account and rolls them up to one row
per customer with exact decimal rules.  Around that core it offers typed
landing loads with quarantine, declarative data-quality suites, run-to-run
comparison, and jobs that turn per-operator query statistics and statement
histories into node, edge, depth, time-breakdown, lineage and acceptance
tables.  The figures come from an invented teaching model.
"""

__all__ = ["jobs", "params", "session"]
