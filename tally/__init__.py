"""tally: operational claims reporting, skew-resistant joins and trend analysis on Spark.

Every public function takes and returns Spark DataFrames or Columns, so whole
reports stay one lazy plan that Catalyst optimises and the cluster executes.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
