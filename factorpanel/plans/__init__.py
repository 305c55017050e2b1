"""Job definitions. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs only wire sources, operators and sinks together. Jobs that write output take an ``out_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``.
"""
