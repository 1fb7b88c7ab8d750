"""marketbars: daily OHLCV price series as composable Spark DataFrame operators.

The package turns raw quote-provider frames into a raw-layer bar store
("Bronze"), adds trailing-window indicators ("Gold"), and serves
per-ticker reports.  Every operator takes and returns DataFrames; paths
are always arguments, and nothing creates or stops a SparkSession.
"""

__version__ = "0.1.0"
