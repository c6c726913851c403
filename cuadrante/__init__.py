"""cuadrante: incident analytics and forecasting on Spark.

Every operator takes and returns a ``DataFrame`` and names its columns through
arguments, so the same call serves one series or a million and the whole job
stays one lazy plan that Catalyst optimises.  Sub-packages:

* ``sources``   – reading, writing and persisting tables, models and run logs
* ``functions`` – column expressions (calendar parts, hashes, labels)
* ``operators`` – DataFrame -> DataFrame building blocks (profiles, rankings,
  series, features, diagnostics, metrics, models, forecasts)
* ``plans``     – the named analysis jobs, each a function of
  ``(spark, data_dir)`` returning a DataFrame
* ``streaming`` – incremental jobs over arriving report files
"""

__version__ = "0.1.0"
