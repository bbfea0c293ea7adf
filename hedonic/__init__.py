"""hedonic: house-price analytics on Spark.

Profiles raw sales tables, cleans and aligns training and scoring data,
ranks price drivers, fits feature pipelines and regression models with
MLlib, scores homes, and keeps versioned prediction runs and streaming
listing state. Every public function takes and returns Spark DataFrames so
jobs compose with ``DataFrame.transform`` and run unchanged from a laptop
to a cluster.
"""

__version__ = "0.1.0"
