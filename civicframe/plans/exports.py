"""Sensor exports: delimited files whose headers differ from one supplier or period to the next."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.operators.columns import first_present
from civicframe.sources.delimited import read_tagged

# Column names of the exports and the project's names for them.
EXPORT_NAMES = {"ID": "reading_id", "Device ID": "device_id", "Messdatum": "messdatum",
                "Lufttemperatur": "lufttemperatur", "Relative Luftfeuchtigkeit": "relative_luftfeuchtigkeit",
                "Niederschlag": "niederschlag", "Luftdruck": "luftdruck"}
# A place may stand in several columns: the record's own one, the site's and the current one.
PLACES = {"plz": ["plz", "PLZ_stand", "PLZ_akt"], "strasse": ["strasse", "Straße_stand", "Straße_akt"]}
COLUMNS = ["device_id", "messdatum", "lufttemperatur", "relative_luftfeuchtigkeit", "niederschlag", "luftdruck",
           "plz", "strasse"]


def read_sensor_exports(spark: SparkSession, folder: str, names: Mapping[str, str] = EXPORT_NAMES) -> DataFrame:
    """All export files below ``folder`` as one table with the project's column names; empty text is null."""
    rows = read_tagged(spark, folder, "*.csv", names=names)
    rows = rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])
    for target, candidates in PLACES.items():
        rows = first_present(rows, target, candidates)
    return rows.select(F.col("reading_id").cast("bigint").alias("reading_id"), *COLUMNS)
