"""holdfast: permanent experiment holdouts on Spark.

Selects a month's eligible subscribers, bands their features into strata,
splits newcomers into control and test with a salted hash and exact
per-stratum quotas, checks the split for balance, keeps every assignment in a
ledger partitioned by month, and profiles the inputs the split depends on.
Everything is a DataFrame operation; only aggregated report rows reach the
Spark driver.
"""

__version__ = "0.1.0"
