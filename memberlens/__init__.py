"""Member analytics on Spark.

Reports on the members of a subscription site: subscribers and cancellations,
login activity, loyalty points, members who unlocked every module, and opens and
clicks of email campaigns.  Every report is a DataFrame plan built from the raw
site and email-service tables, so it runs unchanged on a laptop or a cluster.

Layout:

* ``sources``   - declared schemas, table scans, extract and page imports.
* ``functions`` - Column expressions (emails, names, labels, times, properties).
* ``operators`` - reusable DataFrame operators (attributes, ranking, numbering,
  interval joins, connected components).
* ``plans``     - the reports themselves, one module per subject.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
* ``sinks``     - CSV export, staged publishing, batching and cell coercion.
* ``models``    - Spark ML models over member activity.
* ``jobs``      - one ``(spark, tables_dir)`` runner per report.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
