"""facturaflow: reconciliation and repair of electronic-invoice data on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``    - table, CSV, JDBC and HTML readers and writers
* ``functions``  - column expressions for document keys and embedded JSON/XML
* ``operators``  - relational building blocks, portal verification, remote calls
* ``plans``      - the end-to-end jobs (reconciliation, repair, submission, reports)
* ``streaming``  - resumable Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
