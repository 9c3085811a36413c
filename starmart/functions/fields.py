"""Column expressions that split raw CSV records and type their fields.

Export files arrive as text records. Splitting and typing happen in Spark
expressions (a regular expression and ``try_*`` casts), so the work runs in
the JVM over every partition, never row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: a double-quoted field (a doubled quote stands for one quote), or
# anything up to the next comma. A comma put before the record starts the first field like all
# others, so an empty first field is found too. Possessive repeats keep long fields off the stack.
CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

BYTE_ORDER_MARK = "﻿"


def strip_bom(c: Column) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(c, "^" + BYTE_ORDER_MARK, "")


def has_bom(c: Column) -> Column:
    return c.startswith(BYTE_ORDER_MARK)


def csv_fields(line: Column) -> Column:
    """Split a CSV record into its fields.

    An unquoted empty field is NULL; a quoted empty field is the empty string;
    quotes around a field are removed and a doubled quote inside becomes one.
    Text is otherwise kept as is (untrimmed, in its case).
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)

    def one(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        return F.when(quoted, inner).when(f == F.lit(""), F.lit(None).cast("string")).otherwise(f)

    return F.transform(raw, one)


# Accepted timestamp layouts: ISO-like, month/day/year with minutes, and
# month/day/year with seconds and a 12-hour AM/PM clock.
_ISO = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
_MDY_HM = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"
_MDY_HMS_AMPM = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) ([AaPp][Mm])$"


def _group(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).try_cast("int")


def parse_timestamp(c: Column) -> Column:
    """timestamp_ntz from any accepted layout; NULL when the text fits none or is not a real time."""
    iso = F.try_make_timestamp_ntz(
        _group(c, _ISO, 1), _group(c, _ISO, 2), _group(c, _ISO, 3),
        _group(c, _ISO, 4), _group(c, _ISO, 5), _group(c, _ISO, 6))
    mdy = F.try_make_timestamp_ntz(
        _group(c, _MDY_HM, 3), _group(c, _MDY_HM, 1), _group(c, _MDY_HM, 2),
        _group(c, _MDY_HM, 4), _group(c, _MDY_HM, 5), F.lit(0))
    hour12 = _group(c, _MDY_HMS_AMPM, 4)
    is_pm = F.upper(F.regexp_extract(c, _MDY_HMS_AMPM, 7)) == F.lit("PM")
    hour24 = (F.when((hour12 >= 1) & (hour12 <= 12), (hour12 % 12) + F.when(is_pm, 12).otherwise(0)))
    ampm = F.try_make_timestamp_ntz(
        _group(c, _MDY_HMS_AMPM, 3), _group(c, _MDY_HMS_AMPM, 1), _group(c, _MDY_HMS_AMPM, 2),
        hour24, _group(c, _MDY_HMS_AMPM, 5), _group(c, _MDY_HMS_AMPM, 6))
    return (F.when(c.rlike(_ISO), iso)
            .when(c.rlike(_MDY_HM), mdy)
            .when(c.rlike(_MDY_HMS_AMPM), ampm))


def parse_typed(c: Column, ddl_type: str) -> Column:
    """Type one text field. Numbers may carry surrounding spaces; a failed parse is NULL."""
    t = ddl_type.lower()
    if t == "string":
        return c
    if t.startswith("timestamp"):
        return parse_timestamp(c)
    if t in ("int", "integer", "bigint") or t.startswith("decimal"):
        return F.trim(c).try_cast(t)
    raise ValueError(f"no parser for type {ddl_type}")


def fails_to_parse(c: Column, ddl_type: str) -> Column:
    """True when a non-empty field of a typed column does not parse."""
    if ddl_type.lower() == "string":
        return F.lit(False)
    return c.isNotNull() & (c != F.lit("")) & parse_typed(c, ddl_type).isNull()
