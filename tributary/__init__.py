"""Change-data-capture on Spark.

Turns MySQL row-based binary logs (landed log files or relayed event rows) into
typed change tables, applies declarative JSON rules that pick tables, filter rows
and project columns, and delivers the results as DataFrames or JSON payloads.
The same rules also run on ordinary Spark tables, in batch and streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
