"""Text cleaning expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


# The characters a regular expression's \s matches: space, tab, newline,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


# German month names (after folding umlauts and keeping only a-z) to numbers.
# March also appears as "marz" (umlaut dropped) and "mrz" (abbreviation or a
# mis-decoded umlaut).
MONTH_NUMBERS = {
    "januar": 1, "februar": 2, "maerz": 3, "marz": 3, "mrz": 3, "april": 4,
    "mai": 5, "juni": 6, "juli": 7, "august": 8, "september": 9,
    "oktober": 10, "november": 11, "dezember": 12,
}


def month_key(c: Column) -> Column:
    """Lower-case, fold umlauts and sharp s, and keep only the letters a-z."""
    s = F.lower(strip(c))
    for src, dst in (("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss")):
        s = F.replace(s, F.lit(src), F.lit(dst))
    return F.regexp_replace(s, "[^a-z]", "")


def month_number(c: Column) -> Column:
    """Month number 1..12 of a German month name; fails the job otherwise."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(MONTH_NUMBERS.items())])
    number = F.try_element_at(lookup, month_key(c)).cast("long")
    return F.when(number.isNotNull(), number).otherwise(
        F.raise_error(F.concat(F.lit("unknown month value: "), F.coalesce(c, F.lit("NULL"))))
    ).cast("long")


# Land-use keywords found in street names: the first class whose words occur in
# the lower-cased name wins; anything else, null included, is urban.
GREEN_WORDS = ("park", "wald", "grun", "gruen", "wiese", "garten")
WATER_WORDS = ("ufer", "see", "teich", "bach", "fluss", "kanal")


def landuse_class(street: Column) -> Column:
    """'green', 'water' or 'urban' from keywords in a street name."""
    s = F.lower(street)

    def any_word(words):
        cond = F.lit(False)
        for w in words:
            cond = cond | F.coalesce(s.contains(w), F.lit(False))
        return cond

    return (F.when(any_word(GREEN_WORDS), F.lit("green"))
            .when(any_word(WATER_WORDS), F.lit("water"))
            .otherwise(F.lit("urban")))


def recode(value: Column, names: dict[str, str], default: str | None = None) -> Column:
    """Replace exact values by ``names``; others become ``default``, or stay as they are without one."""
    rest = value if default is None else F.when(value.isNotNull(), F.lit(default))
    if not names:
        return rest
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(names.items())])
    return F.coalesce(F.try_element_at(lookup, value), rest)


def code_and_name(label: Column):
    """Split ``'011 Name'`` into the numeric code 11 and ``'Name'``.

    A label that is not digits, white space, then text keeps the whole label
    as name and gets a null code.
    """
    s = strip(label)
    pattern = r"^([0-9]+)\s+(.+)$"
    matched = s.rlike(pattern)
    code = F.when(matched, F.regexp_extract(s, pattern, 1).try_cast("long"))
    name = F.when(matched, F.regexp_extract(s, pattern, 2)).otherwise(s)
    return code, name
