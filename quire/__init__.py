"""quire: household-planning and document-corpus jobs on Spark.

Every public function takes and returns DataFrames (operators), or takes a
SparkSession plus the folder that holds the source tables (jobs).
"""

__version__ = "0.1.0"
