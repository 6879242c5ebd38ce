"""Job entry points. Each takes a SparkSession and the folder of source tables, and returns a DataFrame.

All jobs accept `settings`. Jobs that write results also accept `out_dir`, where they overwrite only their own
tables. If it is omitted, they write to a new folder under `spark.checkpoint.dir` and log its path.
"""
