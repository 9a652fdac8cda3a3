"""streamforge: order-stream, keyed-table, load and model-scoring jobs on Spark.

Every transformation is a function from DataFrame to DataFrame that works on
batch tables and streams alike; sinks return their StreamingQuery; jobs in
``streamforge.plans`` wire sources, operators and sinks together and return a
DataFrame with the job's result.
"""

__all__ = ["session", "sources", "functions", "operators", "streaming", "ml", "plans"]
