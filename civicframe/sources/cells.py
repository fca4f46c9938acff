"""Workbook sheets landed as cells (sheet, row, column, value) turned into records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.functions.numbers import german_integer
from civicframe.functions.text import strip


def header_columns(cells: DataFrame, sheet: str, row: str, col: str, value: str,
                   header_row: int, first_col: int, last_col: int,
                   skip_word: str | None = None) -> DataFrame:
    """Columns named by a header row: (sheet, column, name), newlines made spaces.

    Blank header cells drop their column, as do headers containing ``skip_word``.
    """
    text = F.col(value)
    keep = (F.col(row) == header_row) & F.col(col).between(first_col, last_col) & \
        text.isNotNull() & (strip(text) != "")
    if skip_word:
        keep = keep & ~text.contains(skip_word)
    return cells.where(keep).select(F.col(sheet), F.col(col).alias("_col"),
                                    F.regexp_replace(text, "\r?\n", " ").alias("_name"))


def labelled_rows(cells: DataFrame, sheet: str, row: str, col: str, value: str,
                  first_row: int, label_pattern: str) -> DataFrame:
    """Data rows whose label cell (column 0) matches ``label_pattern``."""
    label = F.col(value)
    return cells.where((F.col(col) == 0) & (F.col(row) >= first_row) & label.rlike(label_pattern)) \
        .select(F.col(sheet), F.col(row), label.alias("_label"))


def cell_numbers(cells: DataFrame, value: str) -> F.Column:
    """Cell text as an integer: thousands dots removed; dashes and blanks are null."""
    return german_integer(F.col(value))
