"""gridlens: grid-computing analytics as composable Spark DataFrame jobs.

From job and task status logs, job records, dataset catalogues, replica records and
landed JSON resource documents, gridlens computes queue load and efficiency, job
and task timings, dataset popularity and usage forecasts, replica and storage
snapshots, and rankings of where to send work next.

Layout:

* ``gridlens.functions``  column expressions: state sets, exact rounding, name parsing
* ``gridlens.sources``    table schemas and readers, JSON document feeds, sinks
* ``gridlens.operators``  the reports, as functions from DataFrames to a DataFrame
* ``gridlens.streaming``  backfill and stream-fed refresh of the reports
* ``gridlens.plans``      one ready-to-run report per name over a folder of tables
"""

__version__ = "0.1.0"
