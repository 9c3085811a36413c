"""Fact tables of the EMS mart: incidents (one row per report), vital signs and procedures.

Lookups join facts to dimensions. Dimension sides are small; Spark broadcasts
them when their size is known to be under the broadcast threshold (a stored
dimension's file size, or at run time through adaptive execution) and
falls back to a shuffle join otherwise. Only the fixed-size vital type
dimension is broadcast unconditionally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.gcs import gcs_score
from starmart.functions.text import blank_to_null, boolean_text, boolean_token, normalize_code
from starmart.operators.dedup import gather, top_one_per_key
from starmart.operators.merge import (batch_actions, batch_ordinal, fold_into_empty, merge_reduced,
                                      reduce_batches)
from starmart.operators.reshape import unpivot_structs
from starmart.plans.dimensions import UNKNOWN_CODE
from starmart.plans.versions import latest_versions_first_exported, row_digest, version_tiebreak
from starmart.sources.schemas import (FACT_INCIDENT_COLUMNS, FACT_PROCEDURE_COLUMNS,
                                      FACT_VITAL_COLUMNS, INCIDENT_STAGE_COLUMNS,
                                      PROCEDURES_STAGE_COLUMNS)

# --------------------------------------------------------------------------- incidents

# Staged columns copied into the incident fact (shift and the crew list are dropped).
INCIDENT_COPIED = [c for c in INCIDENT_STAGE_COLUMNS if c not in ("shift", "crew_member_id_list")]
INCIDENT_KEYS = ["unit_key", "destination_key", "transport_disp_key", "unit_disp_key"]
# What choosing among a report's versions reads.
VERSION_COLUMNS = [*INCIDENT_COPIED, "exported_at", "export_file"]
# Inserted with the report and never updated afterwards.
INCIDENT_INSERT_ONLY = ["incident_number"]


def resolve_incident_keys(versions: DataFrame, dim_unit: DataFrame, dim_destination: DataFrame,
                          dim_disposition: DataFrame, normalize_lookups: bool = False,
                          unknown_disposition: bool = False) -> DataFrame:
    """Add the four dimension keys to incident versions.

    unit_key matches the normalized unit code; destination_key matches the raw
    destination code exactly; both fall back to the '_UNK' member. The two
    disposition keys match the raw label of their source type exactly and stay
    NULL when nothing matches. ``normalize_lookups`` matches trimmed (and, for
    destinations, upper-cased) values instead; ``unknown_disposition`` falls
    back to the '_UNK' disposition member.
    """
    unit_unknown = dim_unit.where(F.col("unit_code") == UNKNOWN_CODE).select(
        F.max("unit_key")).scalar()
    dest_unknown = dim_destination.where(F.col("destination_code") == UNKNOWN_CODE).select(
        F.max("destination_key")).scalar()

    units = dim_unit.select(F.col("unit_code").alias("__u_code"), F.col("unit_key").alias("__u_key"))
    dests = dim_destination.select(F.col("destination_code").alias("__d_code"),
                                   F.col("destination_key").alias("__d_key"))
    dest_value = normalize_code("destination_code") if normalize_lookups else F.col("destination_code")
    out = (versions
           .join(units, normalize_code("unit_code") == F.col("__u_code"), "left")
           .join(dests, dest_value == F.col("__d_code"), "left"))
    for role, raw, key in (("transport", "transport_disposition", "transport_disp_key"),
                           ("unit", "unit_disposition", "unit_disp_key")):
        members = dim_disposition.where(F.col("source_type") == role)
        side = members.select(F.col("label_raw").alias(f"__{role}_label"),
                              F.col("disposition_key").alias(f"__{role}_key"))
        value = F.trim(raw) if normalize_lookups else F.col(raw)
        out = out.join(side, value == F.col(f"__{role}_label"), "left")
        fallback = None
        if unknown_disposition:
            fallback = members.where(F.col("label_raw") == UNKNOWN_CODE).select(
                F.max("disposition_key")).scalar()
        resolved = F.col(f"__{role}_key") if fallback is None else F.coalesce(
            F.col(f"__{role}_key"), fallback)
        out = out.withColumn(key, resolved.cast("bigint"))
    return (out.withColumn("unit_key", F.coalesce("__u_key", unit_unknown).cast("bigint"))
            .withColumn("destination_key", F.coalesce("__d_key", dest_unknown).cast("bigint")))


def fact_incident(latest: DataFrame, dim_unit: DataFrame, dim_destination: DataFrame,
                  dim_disposition: DataFrame, **options) -> DataFrame:
    """The incident fact from one version per report."""
    keyed = resolve_incident_keys(latest, dim_unit, dim_destination, dim_disposition, **options)
    return keyed.select(*FACT_INCIDENT_COLUMNS)


def incident_row_columns() -> list[str]:
    """Columns carried through a newer-wins merge of incident versions."""
    return ["pcr_number", *INCIDENT_KEYS, *[c for c in INCIDENT_COPIED if c != "pcr_number"]]


def reduce_incident_batches(keyed_rows: DataFrame, batch: str = "exported_at") -> DataFrame:
    """Per report, the candidates of a run of ordered export batches (see ``reduce_batches``)."""
    return reduce_batches(keyed_rows, ["pcr_number"], "last_modified", batch,
                          incident_row_columns(), [F.col("export_file"), row_digest(INCIDENT_COPIED)])


def merge_incident_batches(keyed_rows: DataFrame, state: DataFrame | None = None,
                           batch: str = "exported_at") -> DataFrame:
    """Apply export batches, in ``batch`` order, to the incident fact, newer versions winning.

    A new report is inserted; a stored report is replaced only when both
    versions are stamped and the batch's is strictly greater, and then
    ``incident_number`` keeps its inserted value. With ``state`` given, the
    result carries an ``_action`` column per row.
    """
    reduced = reduce_incident_batches(keyed_rows, batch)
    cols = incident_row_columns()
    if state is None:
        return fold_into_empty(reduced, ["pcr_number"], "last_modified", cols,
                               INCIDENT_INSERT_ONLY).select(*FACT_INCIDENT_COLUMNS)
    merged = merge_reduced(state, reduced, ["pcr_number"], "last_modified", cols,
                           INCIDENT_INSERT_ONLY)
    return merged.select(*FACT_INCIDENT_COLUMNS, "_action")


def incident_batch_actions(keyed_rows: DataFrame, batch: str = "exported_at") -> DataFrame:
    """Per (report, batch): whether the batch inserted, updated or left the report unchanged."""
    return batch_actions(keyed_rows, ["pcr_number"], "last_modified", batch,
                         incident_row_columns(), [F.col("export_file"), row_digest(INCIDENT_COPIED)])


def incident_candidates(incidents: DataFrame, by_export: bool = False,
                        tiebreak: Sequence[Column] = ()) -> DataFrame:
    """What a merge needs of each report in a batch: its ``first`` and ``best`` version (see ``reduce_batches``).

    The batch counts as one export with just a ``best`` version; of tied ones the one exported first counts. With
    ``by_export`` it is several exports, merged in order of ``exported_at``; of tied versions in one
    of them, that with the greatest ``tiebreak`` counts.
    """
    rows = incidents.where(F.col("pcr_number").isNotNull())
    if by_export:
        return reduce_batches(rows, ["pcr_number"], "last_modified", "exported_at", INCIDENT_COPIED,
                              [*tiebreak, row_digest(INCIDENT_COPIED)])
    latest = latest_versions_first_exported(gather(rows.select(*VERSION_COLUMNS), "pcr_number"), [c for c in INCIDENT_COPIED if c not in ("pcr_number", "last_modified")])
    return latest.select("pcr_number", F.struct(*INCIDENT_COPIED).alias("best"))


# --------------------------------------------------------------------------- vitals

_NUM = "decimal(18,4)"


def _measure(code: str, numeric: Column | None, text: Column, unit: str | None = None,
             scale: Column | None = None, qualifiers: Column | None = None) -> Column:
    return F.struct(
        F.lit(code).alias("vital_type_code"),
        (numeric.cast(_NUM) if numeric is not None else F.lit(None).cast(_NUM)).alias("value_numeric"),
        text.cast("string").alias("value_text"),
        F.lit(unit).cast("string").alias("unit"),
        (scale if scale is not None else F.lit(None)).cast("string").alias("scale_name"),
        (qualifiers if qualifiers is not None else F.lit(None)).cast("string").alias("qualifiers"))


def _integer(code: str, unit: str | None = None, scale: Column | None = None,
             qualifiers: Column | None = None) -> tuple[Column, Column]:
    c = F.col(code)
    # The text is the integer's own digits, cast from the integer, not via the decimal.
    return c.isNotNull(), _measure(code, c, c.cast("string"), unit, scale, qualifiers)


def _text(code: str, scale: Column | None = None) -> tuple[Column, Column]:
    c = F.col(code)
    return c.isNotNull(), _measure(code, None, c, None, scale)


def vital_measure_specs(unparsed: str = "worst") -> list[tuple[Column, Column]]:
    """The 29 measurements of one wide vital-sign row, as (present, struct) pairs.

    Codes equal the staged column names. Integers give a number and their
    digits; text columns give untrimmed text; the prior-care flag gives
    'true'/'false' for a recognised token and nothing otherwise; GCS components
    give their clamped score and raw text, with the qualifier list.
    """
    q = F.col("gcs_qualifier_list")
    specs = [
        _integer("pain_score", scale=F.col("pain_scale_type")),
        _text("pain_scale_type", scale=F.col("pain_scale_type")),
        _integer("spo2", "%"),
        _integer("heart_rate", "bpm"),
        _integer("resp_rate", "rpm"),
        _integer("sbp", "mmHg"),
        _integer("dbp", "mmHg"),
        _integer("map", "mmHg"),
        _integer("etco2", "mmHg"),
        _integer("blood_glucose", "mg/dL"),
        _integer("temperature_f", "F"),
    ]
    for code in ("avpu", "bp_method", "hr_method", "pulse_rhythm", "resp_effort",
                 "temperature_method", "cardiac_rhythm", "ecg_type", "reperfusion_checklist"):
        specs.append(_text(code))
    flag = boolean_text("obtained_prior_care")
    specs.append((flag.isNotNull(), _measure("obtained_prior_care", None, flag)))
    for comp in ("gcs_eye", "gcs_verbal", "gcs_motor"):
        c = F.col(comp)
        specs.append((c.isNotNull(), _measure(comp, gcs_score(c, comp, unparsed), c, None, None, q)))
    specs.append(_integer("gcs_total", qualifiers=q))
    for code in ("stroke_scale_type", "stroke_scale_result"):
        specs.append(_text(code))
    specs.append(_integer("apgar_score"))
    specs.append(_integer("revised_trauma_score"))
    return specs


def _timed_vitals(vitals: DataFrame) -> DataFrame:
    """Wide rows with a report number and a time; a missing version becomes the time."""
    return (vitals.where(F.col("pcr_number").isNotNull() & F.col("vital_taken_time").isNotNull())
            .withColumn("last_modified", F.coalesce("last_modified", "vital_taken_time")))


def vital_measurements(vitals: DataFrame, dim_vital_type: DataFrame,
                       extra: tuple[str, ...] = (), unparsed: str = "worst") -> DataFrame:
    """Long measurements from wide vital-sign rows, before one is chosen per key.

    Rows without a report number or time are dropped; a missing version
    becomes the measurement time. Blank measurements (no number, text empty
    after trimming) are dropped, and only codes of the vital type dimension
    are kept. ``extra`` columns (such as lineage) are carried along.
    """
    base = _timed_vitals(vitals)
    ids = ["pcr_number", "vital_taken_time", "last_modified", *extra]
    long = unpivot_structs(base, ids, vital_measure_specs(unparsed))
    long = long.where(F.col("value_numeric").isNotNull() | blank_to_null("value_text").isNotNull())
    types = F.broadcast(dim_vital_type.select("vital_type_code", "vital_type_key"))
    return long.join(types, "vital_type_code", "inner")


def measurement_rank() -> list[Column]:
    """Order among measurements of one key in one batch: newest, numeric first, greatest trimmed text."""
    return [F.col("last_modified").desc(), F.col("value_numeric").isNotNull().desc(),
            F.trim("value_text").desc_nulls_first(), F.col("value_text").desc_nulls_first(),
            F.col("value_numeric").desc_nulls_first(), F.col("qualifiers").desc_nulls_first(),
            F.col("scale_name").desc_nulls_first()]


VITAL_KEY = ["pcr_number", "vital_type_key", "vital_taken_time"]


def fact_vital(measurements: DataFrame) -> DataFrame:
    """One row per (report, type, time) from one batch of measurements."""
    chosen = top_one_per_key(measurements, VITAL_KEY, measurement_rank())
    return chosen.withColumn("recorded_by", F.lit(None).cast("string")).select(*FACT_VITAL_COLUMNS)


def merge_vital_batches(measurements: DataFrame, batch: str = "exported_at") -> DataFrame:
    """The vital fact after applying batches in order from an empty fact.

    A stored measurement is replaced only by a strictly newer one, so per key
    the winner is the earliest batch holding the greatest version, and within
    that batch the usual choice among measurements.
    """
    order = [F.col("last_modified").desc(), F.col(batch).asc(), *measurement_rank()[1:]]
    chosen = top_one_per_key(measurements, VITAL_KEY, order)
    return chosen.withColumn("recorded_by", F.lit(None).cast("string")).select(*FACT_VITAL_COLUMNS)


def chosen_measurements(rows: DataFrame, keys: Sequence[str], order: Sequence[Column],
                        keep: Sequence[Column] = ()) -> DataFrame:
    """Per key of wide vital-sign rows the best measurement of each type, in an array ``measurements``.

    The greatest ``order`` wins, then the order of ``measurement_rank``. ``keep`` are further
    aggregates. Each measurement is chosen in one pass over the wide rows.
    """
    specs, best = vital_measure_specs(), []
    rows = rows.withColumn("version", F.struct(*order))
    for i, (present, m) in enumerate(specs):
        text, number = m["value_text"], m["value_numeric"]
        # The order of ``measurement_rank``, greatest first.
        rank = F.struct("version", number.isNotNull(), F.trim(text), text.alias("value_text"),
                        number.alias("value_numeric"), m["qualifiers"].isNull(), m["qualifiers"].alias("qualifiers"),
                        m["scale_name"].isNull(), m["scale_name"].alias("scale_name"), m["unit"].alias("unit"),
                        m["vital_type_code"].alias("vital_type_code"), F.col("last_modified").alias("last_modified"),
                        F.col("vital_taken_time").alias("taken"))
        filled = present & (number.isNotNull() | blank_to_null(text).isNotNull())
        best.append(F.max(F.when(filled, rank)).alias(f"m{i}"))
    fields = ["vital_type_code", "last_modified", "value_numeric", "value_text", "unit", "scale_name", "qualifiers", "taken"]
    found = F.array(*[F.when(F.col(f"m{i}").isNotNull(), F.struct(*[F.col(f"m{i}.{f}").alias(f) for f in fields]))
                      for i in range(len(specs))])
    chosen = rows.groupBy(*keys).agg(*best, *keep)
    return chosen.select(*[c for c in chosen.columns if c not in {f"m{i}" for i in range(len(specs))}],
                         F.filter(found, lambda x: x.isNotNull()).alias("measurements"))


def measurement_rows(chosen: DataFrame, dim_vital_type: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """Vital fact rows from the ``measurements`` of each report and time."""
    types = F.broadcast(dim_vital_type.select("vital_type_code", "vital_type_key"))
    return (chosen.select(*[c for c in chosen.columns if c != "measurements"], F.inline("measurements"))
            .join(types, "vital_type_code").withColumn("recorded_by", F.lit(None).cast("string"))
            .select(*FACT_VITAL_COLUMNS, *[c for c in together if c not in FACT_VITAL_COLUMNS]))


def _version_order(vitals: DataFrame, batch: str | None) -> list[Column]:
    order = [F.col("last_modified")]
    if batch:
        order += [F.col(batch).isNull(), -batch_ordinal(F.col(batch), dict(vitals.dtypes)[batch])]
    return order


def vital_fact_rows(vitals: DataFrame, dim_vital_type: DataFrame, batch: str | None = None,
                    together: dict[str, Column] | None = None) -> DataFrame:
    """The vital fact straight from wide rows: what ``fact_vital`` or, with ``batch``, ``merge_vital_batches``
    chooses from their measurements.

    Rows of one report and time are brought together while they are wide, and each measurement is
    chosen in one pass over them, so neither a shuffle nor a sort holds a row per measurement.
    With ``together``, named expressions of report and time, all rows that agree in these are
    brought together, and the result has them as columns: later steps by them need no shuffle.
    """
    together = together or {}
    keys = list(dict.fromkeys([*together, "pcr_number", "vital_taken_time"]))
    rows = gather(_timed_vitals(vitals).withColumns(together), *(together or keys))
    return measurement_rows(chosen_measurements(rows, keys, _version_order(vitals, batch)), dim_vital_type, list(together))


def last_measurements(vitals: DataFrame, ends: DataFrame, end: str) -> DataFrame:
    """Per report of ``ends`` (pcr_number and the time ``end``) the last measurement of each type up to that time.

    They are the vital fact's, chosen from wide rows: no row per measurement is joined or shuffled.
    """
    rows = _timed_vitals(vitals).join(ends, "pcr_number").where(F.col("vital_taken_time") <= F.col(end))
    order = [F.col("vital_taken_time"), F.col("last_modified")]
    chosen = chosen_measurements(rows, ["pcr_number"], order, [F.max(end).alias(end)])
    return chosen.select("pcr_number", end, F.inline("measurements")).withColumnRenamed("taken", "vital_taken_time")


def merge_measurements(stored: DataFrame, vitals: DataFrame, batch: str, together: dict[str, Column]) -> DataFrame:
    """Merge wide vital-sign rows into stored ``measurements`` per report and time, newer versions winning.

    Both sides are brought together by ``together`` in one shuffle of wide rows. A stored
    measurement is replaced only by a strictly newer one.
    """
    rows = _timed_vitals(vitals).unionByName(stored, allowMissingColumns=True)
    keys = list(dict.fromkeys([*together, "pcr_number", "vital_taken_time"]))
    rows = rows.withColumns(together).repartition(*together)
    merged = chosen_measurements(rows.withColumnRenamed("measurements", "held"), keys, _version_order(vitals, batch),
                                 [F.max("held").alias("held")])
    newer = F.expr("""filter(measurements, b -> NOT exists(held, s ->
        s.vital_type_code = b.vital_type_code AND s.last_modified >= b.last_modified))""")
    kept = F.expr("filter(held, s -> NOT exists(newer, b -> b.vital_type_code = s.vital_type_code))")
    return (merged.withColumn("newer", F.when(F.col("held").isNull(), F.col("measurements")).otherwise(newer))
            .select(*keys, F.when(F.col("held").isNull(), F.col("newer")).otherwise(F.concat(kept, "newer"))
                    .alias("measurements")))


# --------------------------------------------------------------------------- procedures

PROCEDURE_KEY = ["pcr_number", "procedure_key", "procedure_time"]


def fact_procedure(procedures: DataFrame, dim_procedure: DataFrame, by_export: bool = False) -> DataFrame:
    """One row per (report, procedure, time): the newest version, flags parsed to booleans.

    Of tied versions the one exported last counts, or with ``by_export`` the one exported first, as
    when exports are merged one after the other.
    """
    code = blank_to_null("procedure_code")
    base = (procedures
            .where(F.col("pcr_number").isNotNull() & F.col("procedure_time").isNotNull()
                   & code.isNotNull())
            .withColumn("__code", code)
            .withColumn("last_modified", F.coalesce("last_modified", "procedure_time")))
    keyed = base.join(dim_procedure.select(F.col("procedure_code").alias("__code"),
                                           "procedure_key"), "__code", "inner")
    chosen = top_one_per_key(gather(keyed, "pcr_number"), PROCEDURE_KEY,
                             [F.col("last_modified").desc(), *([F.col("exported_at").asc()] if by_export else []),
                              *version_tiebreak(PROCEDURES_STAGE_COLUMNS)])
    return (chosen.withColumn("successful", boolean_token("successful"))
            .withColumn("prior_to_ems", boolean_token("prior_to_ems"))
            .select(*FACT_PROCEDURE_COLUMNS))
