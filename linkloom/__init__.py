"""linkloom: incremental catalog ingestion, data-quality checks and record linkage on Spark.

Every operator is a function from DataFrames to a DataFrame.  Jobs in
``linkloom.jobs`` read the stored tables from a folder and run one operator
or one round over them.
"""

__all__ = ["jobs"]
