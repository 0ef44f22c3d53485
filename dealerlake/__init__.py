"""dealerlake: sales and operations analytics for a construction-machinery dealer, on Spark.

The package turns the dealer's raw inputs (CRM clients and activity log, time-tracking
exports, monthly market workbooks, delivery sheets and tender-result mails) into reports.

Layout:

* ``sources``   readers and writers: the input tables, delimited exports, workbooks, mail parts.
* ``functions`` Column helpers: text matching and field extraction, date/time parsing, rounding.
* ``operators`` reusable DataFrame -> DataFrame steps: latest versions,
                unit expansion, ranking, profiling, dimensions.
* ``plans``     the reports of each workload, composed from the above.
* ``streaming`` incremental versions of the jobs that keep a table current as input arrives.
"""

__all__ = ["session"]
