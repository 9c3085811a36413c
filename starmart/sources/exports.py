"""Raw export records: landing, header checks, typing into staged layouts, and quarantine.

Export files arrive as text records (``export_lines``: line_id, export_file,
line_no, line_text), line 0 being the file's header. Records are split with
a JVM-side regular expression; each file's header maps fields to staged
columns by name, so a file whose columns come in another order, or lack
one, still types correctly. Typing never fails a job: a record whose field
count is wrong, whose required report number is missing, or whose typed
field does not parse is routed to quarantine with the first rule it breaks.

Headers are one row per file. They are joined to the records by file name;
adaptive execution broadcasts them when small and splits a file that holds
a large share of the records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.fields import csv_fields, has_bom, parse_typed, strip_bom
from starmart.sources.schemas import (INCIDENT_STAGE_DDL, PROCEDURES_STAGE_DDL, VITALS_STAGE_DDL,
                                      ddl_columns, ddl_types)

# Export kinds: kind -> staged layout. The kind is the file-name prefix before '_site'.
KIND_LAYOUTS = {
    "incident_list": INCIDENT_STAGE_DDL,
    "vitals": VITALS_STAGE_DDL,
    "procedures": PROCEDURES_STAGE_DDL,
}
# Kinds whose records must carry a report number.
PCR_REQUIRED = ("incident_list",)


def export_kind(file_col: Column) -> Column:
    """The layout kind named by a file name: the prefix before '_site'."""
    return F.nullif(F.regexp_extract(file_col, r"^(.*?)_site", 1), F.lit(""))


def prefix_kind(file_col: Column) -> Column:
    expr = None
    for kind in KIND_LAYOUTS:
        cond = file_col.startswith(kind + "_")
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def land_raw(export_lines: DataFrame, load_id: int) -> DataFrame:
    """Every data record (line 1 on, footers included) split into untyped fields, with lineage."""
    fields = csv_fields(F.col("line_text"))
    return (export_lines.where(F.col("line_no") >= 1)
            .select("line_id", "export_file", F.col("line_no").cast("int").alias("line_no"),
                    export_kind(F.col("export_file")).alias("kind"),
                    fields.alias("fields"),
                    F.size(fields).cast("int").alias("n_fields"),
                    F.lit(load_id).cast("bigint").alias("load_id")))


def export_headers(export_lines: DataFrame) -> DataFrame:
    """One header per export file: kind, byte-order mark flag and column names."""
    heads = (export_lines.where(F.col("line_no") == 0)
             .groupBy("export_file").agg(F.min("line_text").alias("header")))
    return heads.select("export_file", prefix_kind(F.col("export_file")).alias("kind"),
                        has_bom(F.col("header")).alias("has_bom"),
                        csv_fields(strip_bom(F.col("header"))).alias("names"))


def check_export_headers(export_lines: DataFrame) -> DataFrame:
    """Header drift per file: missing, unexpected and reordered columns against the layout."""
    heads = export_headers(export_lines).where(F.col("kind").isNotNull())
    expected = None
    for kind, ddl in KIND_LAYOUTS.items():
        cols = F.array(*[F.lit(c) for c in ddl_columns(ddl)])
        cond = F.col("kind") == kind
        expected = F.when(cond, cols) if expected is None else expected.when(cond, cols)
    h = heads.withColumn("__exp", expected)
    names, exp = F.col("names"), F.col("__exp")
    present_in_header = F.filter(names, lambda x: F.array_contains(exp, x))
    present_in_layout = F.filter(exp, lambda x: F.array_contains(names, x))
    return h.select(
        "export_file", "kind", "has_bom",
        F.size(names).cast("int").alias("n_columns"),
        F.filter(exp, lambda x: ~F.array_contains(names, x)).alias("missing_columns"),
        F.filter(names, lambda x: ~F.coalesce(F.array_contains(exp, x), F.lit(False)))
        .alias("unexpected_columns"),
        (present_in_header != present_in_layout).alias("reordered"))


def files_without_column(export_lines: DataFrame, column: str = "pcr_number") -> DataFrame:
    """Export files whose header lacks ``column``; loads refuse them."""
    return (export_headers(export_lines)
            .where(~F.array_contains(F.col("names"), F.lit(column)))
            .select("export_file"))


def _compute_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that the optimizer doesn't copy into every later expression and filter that uses them."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _parser(ddl_type: str) -> Callable[[Column], Column]:
    return lambda c: parse_typed(c, ddl_type)


def typed_records(export_lines: DataFrame, kind: str, by_position: bool = False) -> DataFrame:
    """Data records of one kind, typed by header name, with the first rule each breaks.

    With ``by_position`` headers are not read: the n-th field fills the n-th staged column, and
    quoted empty text in a typed column breaks a rule too.

    Output: line_id, export_file, line_no, the staged columns, ``reason``
    ('field_count', 'missing_pcr', 'bad_value' or NULL when accepted),
    ``column_name`` and ``raw_value`` of the first failing typed field.
    """
    types = ddl_types(KIND_LAYOUTS[kind])
    lines = export_lines.where(F.col("export_file").startswith(kind + "_"))
    records = land_raw(lines, 0)
    if by_position:
        records = records.select("*", F.lit(len(types)).alias("n_names"),
                                 F.sequence(F.lit(1), F.lit(len(types))).alias("places"))
    else:
        # Where each staged column stands in a file's records: found once per file, 0 if it lacks the column.
        places = F.transform(F.array(*map(F.lit, types)), lambda c: F.array_position("names", c).cast("int"))
        heads = export_headers(lines).select("export_file", F.size("names").alias("n_names"), places.alias("places"))
        records = records.join(heads, "export_file", "left")
    fields = F.col("fields")
    raw = F.transform("places", lambda p: F.when(p > 0, F.try_element_at(fields, p)))
    rows = _compute_once(records, {"raw": raw})
    # Columns of one type are parsed by one expression, which keeps generated code small.
    column, typed, failing = {}, {}, []
    for t in dict.fromkeys(types.values()):
        mine = [k for k, other in enumerate(types.values()) if other == t]
        if t != "string":
            typed[f"as_{len(typed)}"] = F.transform(F.array(*[F.get("raw", F.lit(k)) for k in mine]), _parser(t))
        for i, k in enumerate(mine):
            name = list(types)[k]
            value = F.get("raw", F.lit(k))
            column[name] = value if t == "string" else F.get(f"as_{len(typed) - 1}", F.lit(i))
            if t != "string":
                filled = value.isNotNull() if by_position else value != F.lit("")
                failing.append(F.when(filled & column[name].isNull(), F.struct(
                    F.get("places", F.lit(k)).alias("pos"), F.lit(name).alias("column_name"), value.alias("raw_value"))))
    bad = F.array_min(F.filter(F.array(*failing), lambda x: x.isNotNull()))
    reason = F.when(~F.coalesce(F.col("n_fields") == F.col("n_names"), F.lit(False)), F.lit("field_count"))
    if kind in PCR_REQUIRED:
        reason = reason.when(column["pcr_number"].isNull(), F.lit("missing_pcr"))
    reason = reason.when(F.col("bad").isNotNull(), F.lit("bad_value"))
    is_bad = F.col("reason") == "bad_value"
    return (_compute_once(_compute_once(rows, typed), {"bad": bad})
            .select("line_id", "export_file", "line_no", *[column[c].alias(c) for c in types], reason.alias("reason"), "bad")
            .withColumn("column_name", F.when(is_bad, F.col("bad.column_name")))
            .withColumn("raw_value", F.when(is_bad, F.col("bad.raw_value"))).drop("bad"))


def ingest_exports(export_lines: DataFrame, kind: str) -> DataFrame:
    """Accepted records of one kind in the staged layout, keyed by line_id; repeats kept."""
    cols = ddl_columns(KIND_LAYOUTS[kind])
    return (typed_records(export_lines, kind).where(F.col("reason").isNull())
            .select("line_id", "export_file", *cols))


def quarantine_rejects(export_lines: DataFrame) -> DataFrame:
    """Every rejected data record of every kind, with the first rule it breaks."""
    out = None
    for kind in KIND_LAYOUTS:
        part = (typed_records(export_lines, kind).where(F.col("reason").isNotNull())
                .select("line_id", "export_file", "line_no", "reason", "column_name", "raw_value"))
        out = part if out is None else out.unionByName(part)
    return out
