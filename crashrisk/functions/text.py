"""Column expressions that pull date parts, driver factors and vehicle
configurations out of the export's packed text fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM. Each "default" reading reproduces
the default rules exactly, oddities included; each "clean" reading is
the corrected option.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default rule deletes driver labels with this character-class pattern. It
# removes every 'D', '4' and ':' and some digits, so 'Distracted' loses its
# 'D' and 'D5:' leaves a '5'. Kept verbatim because prepared values depend on it.
DRIVER_LABEL_PATTERN = "[D1:]*[D2:]*[D3:]*[D4:]"

# Placeholders the default rule substitutes for a missing packed list.
EMPTY_DRIVER_LIST = "D1:()"
EMPTY_VEHICLE_LIST = "V1:()"

# An entry separator: a '/' with optional spaces, followed by the next label.
_DRIVER_ENTRY_SPLIT = r"\s*/\s*(?=D\d+:)"
_VEHICLE_ENTRY_SPLIT = r"\s*/\s*(?=V\d+:)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def datetime_parts(c: Column | str) -> dict[str, Column]:
    """Month, day, year and hour of a 'M/D/YY H:MM' text, as raw text pieces.

    Pieces are taken by position after splitting on '/', then ' ', then ':'.
    Nothing is parsed: '01' and '1' differ, AM/PM is ignored, and text with no
    '/' becomes the month. A missing piece is null.
    """
    pieces = F.split(_col(c), "/")
    year_time = F.split(F.get(pieces, 2), " ")
    return {
        "CRASH_MONTH": F.get(pieces, 0),
        "CRASH_DAY": F.get(pieces, 1),
        "CRASH_YEAR": F.get(year_time, 0),
        "CRASH_HOUR": F.get(F.split(F.get(year_time, 1), ":"), 0),
    }


def first_driver_factor(c: Column | str) -> Column:
    """The first driver's contributing circumstances, by the default rule.

    Null reads as an empty entry; the text before the first '/' is kept; the
    label pattern and every parenthesis are deleted; nothing is trimmed.
    """
    filled = F.coalesce(_col(c), F.lit(EMPTY_DRIVER_LIST))
    first = F.substring_index(filled, "/", 1)
    return F.translate(F.regexp_replace(first, DRIVER_LABEL_PATTERN, ""), "()", "")


def _strip_top_level_parentheses(s: Column) -> Column:
    """Remove the '(' opening and the ')' closing each top-level group.

    Walks the characters once, tracking nesting depth, so inner parentheses
    and text between groups survive: '(a(b)),(c)' becomes 'a(b),c'.
    """

    def step(acc: Column, ch: Column) -> Column:
        depth = acc["d"]
        is_open = ch == F.lit("(")
        is_close = ch == F.lit(")")
        drop = (is_open & (depth == 0)) | (is_close & (depth == 1))
        new_depth = (
            F.when(is_open, depth + 1).when(is_close & (depth > 0), depth - 1).otherwise(depth)
        )
        out = F.when(drop, acc["o"]).otherwise(F.concat(acc["o"], ch))
        return F.struct(new_depth.alias("d"), out.alias("o"))

    start = F.struct(F.lit(0).alias("d"), F.lit("").alias("o"))
    return F.when(
        s.isNotNull(), F.aggregate(F.split(s, ""), start, step, lambda acc: acc["o"])
    )


def driver_entries(c: Column | str) -> Column:
    """The packed driver text split into its entries, labels still on."""
    return F.split(_col(c), _DRIVER_ENTRY_SPLIT)


def driver_number(entry: Column) -> Column:
    """The number in the entry's 'D<n>:' label, or null."""
    return F.regexp_extract(entry, r"^\s*D(\d+):", 1).try_cast("int")


def clean_driver_entry(entry: Column) -> Column:
    """One driver's circumstances without label and outer parentheses."""
    return F.trim(_strip_top_level_parentheses(F.regexp_replace(entry, r"^\s*D\d+:", "")))


def first_driver_factor_clean(c: Column | str) -> Column:
    """The first driver's contributing circumstances, corrected.

    Entries are split only at a '/' followed by a 'D<n>:' label, so a '/'
    inside an entry survives; the label is dropped, the outer parentheses of
    each top-level group are removed and the result is trimmed. Null stays null.
    """
    return clean_driver_entry(F.get(F.split(_col(c), _DRIVER_ENTRY_SPLIT, 2), 0))


def first_vehicle_parts(c: Column | str) -> dict[str, Column]:
    """The first vehicle's text by the default rule.

    Null reads as an empty entry; vehicle_one is the text before the first
    ')'; vehicle_config is that text with every 'V1:(' removed.
    """
    filled = F.coalesce(_col(c), F.lit(EMPTY_VEHICLE_LIST))
    vehicle_one = F.substring_index(filled, ")", 1)
    return {"vehicle_one": vehicle_one, "vehicle_config": F.replace(vehicle_one, F.lit("V1:("), F.lit(""))}


def clean_vehicle_entry(entry: Column) -> Column:
    """One packed vehicle entry without its 'V<n>:' label and outer parentheses."""
    unlabelled = F.trim(F.regexp_replace(entry, r"^\s*V\d+:", ""))
    return F.trim(F.regexp_replace(unlabelled, r"^\((.*)\)$", "$1"))


def vehicle_entries(c: Column | str) -> Column:
    """The packed vehicle list split into its entries, labels still on."""
    return F.split(_col(c), _VEHICLE_ENTRY_SPLIT)


def first_vehicle_config_clean(c: Column | str) -> Column:
    """The first vehicle's configuration, corrected: inner parentheses kept."""
    return clean_vehicle_entry(F.get(vehicle_entries(c), 0))


def fold_case(c: Column) -> Column:
    """Case-insensitive comparison key: upper then lower case, so 'ß' and 'SS' meet."""
    return F.lower(F.upper(c))
