"""fleetmart: fleet telemetry reliability analytics and retail order marts on Apache Spark.

Every job is a function from DataFrames to DataFrames, built from the Spark
DataFrame API so that Catalyst plans it and the work runs on executors.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
