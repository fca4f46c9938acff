"""civicframe: Spark jobs for municipal open data and climate-sensor feeds.

The package turns raw, text-typed municipal tables (accident files, school
counts, daily epidemic reports, facility registers, land-value map pages,
workbook cells, report texts, population panels, service registries and
sensor feeds) into typed tables, statistics, forecasts, model scores and
sensor-health reports.  Every job is a lazy DataFrame plan: Spark decides
how to partition, shuffle and spill it.

Layout
------
functions/  column expressions (number, date, text and geometry parsing)
operators/  reusable DataFrame -> DataFrame operators (quantiles, box
            statistics, correlations, nearest neighbours, regressions, ...)
sources/    readers and writers (delimited files, JSON pages, cell grids,
            page texts, JSON reports)
plans/      the end-to-end jobs, one module per subject
streaming/  Structured Streaming ingestion of sensor feeds
"""

__version__ = "0.1.0"
