"""Several small result tables as one JSON report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_sections(sections: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per section: name, record count and the records as a JSON array.

    Each section is a small result (ranked or per city); its records are
    ordered by the given columns.
    """
    parts = []
    for name, (df, order) in sections.items():
        rec = F.struct(*[F.col(c) for c in order], F.struct(*df.columns).alias("r"))
        agg = df.agg(F.count(F.lit(1)).alias("n_records"),
                     F.array_sort(F.collect_list(rec)).alias("_recs"))
        parts.append(agg.select(F.lit(name).alias("section"), "n_records",
                                F.to_json(F.transform("_recs", lambda e: e["r"])).alias("records")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_json_report(sections: DataFrame, path: str) -> None:
    """Write the sections as one UTF-8 JSON object ``{section: [records...]}``."""
    key = F.concat(F.lit('"'), F.replace(F.col("section"), F.lit('"'), F.lit('\\"')), F.lit('"'))
    entries = sections.select(F.struct(F.col("section"), F.concat(key, F.lit(":"), F.col("records")).alias("entry"))
                              .alias("e"))
    doc = entries.agg(F.concat(F.lit("{"), F.array_join(
        F.transform(F.array_sort(F.collect_list("e")), lambda e: e.getField("entry")), ","),
        F.lit("}")).alias("value"))
    doc.write.mode("overwrite").text(path)
