"""Supply-chain data quality and catalogue reconciliation on Apache Spark."""

__version__ = "0.1.0"
