"""trailhead: clickstream, merchandising and class-review analytics on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), table loaders and writers (``sources``),
end-to-end reports and named jobs (``plans``) and Structured Streaming jobs
(``streaming``).  Everything runs on Spark's built-in expressions unless a
docstring says otherwise.
"""

__version__ = "0.3.0"
