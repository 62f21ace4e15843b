"""meterflow: usage-revenue reports and keyed-directory analytics on Spark.

The package is a set of DataFrame -> DataFrame functions plus batch and
streaming jobs built from them:

* ``operators.revenue``      windowed revenue reports over SMS billing records
* ``operators.usage_quality`` re-delivered records and late-arrival profiles
* ``operators.directory``    bulk import, write validation and keyed upserts
* ``operators.lookup``       case-insensitive and wildcard lookups, two-tier answers
* ``operators.cache``        least-recently-used cache labels derived from a request log
* ``operators.access``       hit rates, hot keys and request-log summaries
* ``operators.telemetry``    parsing and summarising the telemetry topic
* ``plans``                  whole batch jobs with command-line entry points
* ``streaming``              Structured Streaming versions of the jobs

Nothing here creates a SparkSession on import or collects data rows to the
driver; every function takes DataFrames (or paths) and returns DataFrames.
"""

__version__ = "0.1.0"
