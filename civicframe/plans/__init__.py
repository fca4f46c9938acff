"""End-to-end jobs, one module per subject.

Each public query function takes ``(spark, tables_dir)``, where ``tables_dir``
holds the landed tables as ``<name>.parquet``, and returns a lazy DataFrame.
The ``run_*`` functions execute a whole job and write its outputs.
"""
