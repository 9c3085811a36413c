"""Dimensions of the EMS mart: units, destinations, dispositions, vital types, procedures, providers.

Each builder takes staged rows and, optionally, the dimension as stored, and
returns the next dimension. Stored members keep their surrogate keys; new
members get keys above the largest one, numbered by first export (then by
code), so growing a dimension export by export or all at once gives the
same keys. Members are distinct codes, a small set: the aggregations that
find them combine rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import (blank_to_null, normalize_code, service_level, slugify,
                                     split_list)
from starmart.operators.keys import extend_dimension
from starmart.sources.schemas import (DIM_DESTINATION_DDL, DIM_DISPOSITION_DDL, DIM_PROCEDURE_DDL,
                                      DIM_UNIT_DDL, DIM_VITAL_TYPE_DDL, ddl_columns)

UNKNOWN_CODE = "_UNK"
FIRST_SEEN = "first_exported_at"

# Allowed values of dimension attributes.
SERVICE_LEVELS = ("BLS", "ALS", "UNKNOWN")
SOURCE_TYPES = ("transport", "unit")
DISPOSITION_CATEGORIES = ("transport", "no_transport", "canceled", "standby", "transfer", "other")
SCALE_FAMILIES = ("numeric", "ordinal", "faces", "text", "boolean")


def _first_seen_order(code_col: str):
    return [F.col(FIRST_SEEN).asc_nulls_first(), F.col(code_col).asc()]


def _seed(spark: SparkSession, ddl: str, row: tuple) -> DataFrame:
    return spark.createDataFrame([row], " ".join(ddl.split()))


# --------------------------------------------------------------------------- units

def unit_members(incidents: DataFrame) -> DataFrame:
    """Distinct normalized unit codes (raw NULL skipped, blank kept) with their first export."""
    return (incidents.where(F.col("unit_code").isNotNull())
            .groupBy(normalize_code("unit_code").alias("unit_code"))
            .agg(F.min("exported_at").alias(FIRST_SEEN)))


def seed_dim_unit(spark: SparkSession) -> DataFrame:
    return _seed(spark, DIM_UNIT_DDL, (1, UNKNOWN_CODE, "UNKNOWN", None))


def build_dim_unit(incidents: DataFrame, dim: DataFrame | None = None,
                   keep_first_seen: bool = False) -> DataFrame:
    """Discover units and classify the new ones; stored members stay as they are."""
    spark = incidents.sparkSession
    dim = seed_dim_unit(spark) if dim is None else dim
    grown = extend_dimension(dim, unit_members(incidents), ["unit_code"], "unit_key",
                             _first_seen_order("unit_code"))
    grown = grown.withColumn("service_level", F.coalesce("service_level", service_level(F.col("unit_code"))))
    cols = ddl_columns(DIM_UNIT_DDL) + ([FIRST_SEEN] if keep_first_seen else [])
    return grown.select(*cols)


# --------------------------------------------------------------------------- destinations

def destination_members(incidents: DataFrame) -> DataFrame:
    """Distinct normalized destination codes with one name each: the greatest trimmed non-blank name."""
    return (incidents.where(F.col("destination_code").isNotNull())
            .groupBy(normalize_code("destination_code").alias("destination_code"))
            .agg(F.max(blank_to_null("destination_name")).alias("destination_name"),
                 F.min("exported_at").alias(FIRST_SEEN)))


def seed_dim_destination(spark: SparkSession) -> DataFrame:
    return _seed(spark, DIM_DESTINATION_DDL, (1, UNKNOWN_CODE, "UNKNOWN", None))


def build_dim_destination(incidents: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Discover destinations; refresh names, where a NULL new name keeps the stored one."""
    spark = incidents.sparkSession
    dim = seed_dim_destination(spark) if dim is None else dim
    members = destination_members(incidents)
    grown = extend_dimension(dim, members.drop("destination_name"), ["destination_code"],
                             "destination_key", _first_seen_order("destination_code"))
    names = members.select("destination_code", F.col("destination_name").alias("__new_name"))
    return (grown.join(names, "destination_code", "left")
            .withColumn("destination_name", F.coalesce("__new_name", "destination_name"))
            .select(*ddl_columns(DIM_DESTINATION_DDL)))


# --------------------------------------------------------------------------- dispositions

def disposition_candidates(incidents: DataFrame) -> DataFrame:
    """Distinct (source_type, label_raw) of trimmed, non-blank transport and unit dispositions."""
    tagged = F.array(
        F.struct(F.lit("transport").alias("source_type"),
                 blank_to_null("transport_disposition").alias("label_raw")),
        F.struct(F.lit("unit").alias("source_type"),
                 blank_to_null("unit_disposition").alias("label_raw")))
    return (incidents.select("exported_at", F.inline(tagged))
            .where(F.col("label_raw").isNotNull())
            .groupBy("source_type", "label_raw")
            .agg(F.min("exported_at").alias(FIRST_SEEN)))


def curated_dispositions(curation: DataFrame) -> DataFrame:
    """The curated rows, one per (source_type, label_raw), keyed 1..n in label order."""
    from pyspark.sql import Window

    cols = [c for c in ddl_columns(DIM_DISPOSITION_DDL) if c != "disposition_key"]
    w = Window.orderBy("source_type", "label_raw")
    return (curation.select(*cols).dropDuplicates(["source_type", "label_raw"])
            .withColumn("disposition_key", F.row_number().over(w).cast("bigint"))
            .select(*ddl_columns(DIM_DISPOSITION_DDL)))


def build_dim_disposition(incidents: DataFrame, curation: DataFrame,
                          dim: DataFrame | None = None) -> DataFrame:
    """Curated dispositions plus every unseen label, added as category 'other' with false flags.

    Curated and stored rows are never overwritten; labels compare exactly and
    case-sensitively.
    """
    dim = curated_dispositions(curation) if dim is None else dim
    new = (disposition_candidates(incidents)
           .withColumn("slug", slugify(F.col("label_raw")))
           .withColumn("category", F.lit("other"))
           .withColumn("is_transport_expected", F.lit(False))
           .withColumn("is_patient_encounter", F.lit(False))
           .withColumn("is_canceled", F.lit(False))
           .withColumn("notes", F.lit(None).cast("string")))
    grown = extend_dimension(dim, new, ["source_type", "label_raw"], "disposition_key",
                             [F.col(FIRST_SEEN).asc(), F.col("source_type"), F.col("label_raw")])
    return grown.select(*ddl_columns(DIM_DISPOSITION_DDL))


# --------------------------------------------------------------------------- vital types

def conform_schema(df: DataFrame, ddl: str, defaults: dict | None = None) -> DataFrame:
    """Add columns of ``ddl`` that ``df`` lacks, filled with defaults (NULL if none); keep data.

    Safe to repeat: a conformed table is returned unchanged apart from column order.
    """
    from starmart.sources.schemas import ddl_types

    defaults = defaults or {}
    types = ddl_types(ddl)
    out = df
    for name, typ in types.items():
        if name not in df.columns:
            out = out.withColumn(name, F.lit(defaults.get(name)).cast(typ))
    return out.select(*types.keys())


def validated_scale_family(c: str = "scale_family"):
    """The scale family, failing the job when it lies outside the allowed domain (NULL passes)."""
    col = F.col(c)
    bad = col.isNotNull() & ~col.isin(*SCALE_FAMILIES)
    return F.when(bad, F.raise_error(F.concat(F.lit("scale_family outside its domain: "), col))
                  ).otherwise(col)


def build_dim_vital_type(catalog: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Seed or refresh the measurement types from the catalog.

    A rerun overwrites the listed attributes of stored codes and keeps their
    keys. A scale family outside the domain fails the job, so nothing is written.
    """
    attrs = ["vital_type_code", "nemsis_element", "is_pain_score", "is_numeric", "scale_family",
             "notes", "display_name"]
    batch = (catalog.select(*attrs).dropDuplicates(["vital_type_code"])
             .withColumn("scale_family", validated_scale_family()))
    spark = catalog.sparkSession
    if dim is None:
        dim = spark.createDataFrame([], " ".join(DIM_VITAL_TYPE_DDL.split()))
    dim = conform_schema(dim, DIM_VITAL_TYPE_DDL)
    keyed = extend_dimension(dim.select("vital_type_key", "vital_type_code"),
                             batch.select("vital_type_code", "nemsis_element"),
                             ["vital_type_code"], "vital_type_key",
                             [F.col("nemsis_element").asc(), F.col("vital_type_code").asc()])
    keys = keyed.select("vital_type_key", "vital_type_code")
    refreshed = keys.join(batch, "vital_type_code", "inner")
    kept = dim.join(batch.select("vital_type_code"), "vital_type_code", "left_anti")
    return refreshed.select(*ddl_columns(DIM_VITAL_TYPE_DDL)).unionByName(
        kept.select(*ddl_columns(DIM_VITAL_TYPE_DDL)))


# --------------------------------------------------------------------------- procedures

def procedure_members(procedures: DataFrame) -> DataFrame:
    """Distinct trimmed procedure codes (case and leading zeros kept) with one description each."""
    code = blank_to_null("procedure_code")
    return (procedures.where(code.isNotNull())
            .groupBy(code.alias("procedure_code"))
            .agg(F.max(blank_to_null("procedure_description")).alias("procedure_description"),
                 F.min("exported_at").alias(FIRST_SEEN)))


def build_dim_procedure(procedures: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Discover procedures; a refresh keeps keys and only replaces a description with a non-NULL one."""
    spark = procedures.sparkSession
    if dim is None:
        dim = spark.createDataFrame([], " ".join(DIM_PROCEDURE_DDL.split()))
    members = procedure_members(procedures)
    grown = extend_dimension(dim, members.drop("procedure_description"), ["procedure_code"],
                             "procedure_key", _first_seen_order("procedure_code"))
    names = members.select("procedure_code", F.col("procedure_description").alias("__new"))
    return (grown.join(names, "procedure_code", "left")
            .withColumn("procedure_description", F.coalesce("__new", "procedure_description"))
            .select(*ddl_columns(DIM_PROCEDURE_DDL)))


# --------------------------------------------------------------------------- providers

CREW_DELIMITERS = "|,"


def provider_links(latest: DataFrame) -> DataFrame:
    """(pcr_number, provider_id, crew_position) from the crew list of each report's latest version.

    The list splits on '|' and ','; items are trimmed and empty ones dropped.
    A repeated id keeps the 1-based position of its first occurrence.
    """
    items = split_list("crew_member_id_list", CREW_DELIMITERS)
    return (latest.select("pcr_number", F.posexplode(items).alias("pos", "provider_id"))
            .groupBy("pcr_number", "provider_id")
            .agg((F.min("pos") + 1).cast("int").alias("crew_position")))


def build_dim_provider(links: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Distinct provider ids with stable surrogate keys."""
    spark = links.sparkSession
    if dim is None:
        dim = spark.createDataFrame([], "provider_key bigint, provider_id string")
    members = links.select("provider_id").distinct()
    return extend_dimension(dim, members, ["provider_id"], "provider_key").select(
        "provider_key", "provider_id")


def crew_members(incidents: DataFrame) -> DataFrame:
    """Distinct ids (provider_id) in the crew lists of all report versions."""
    return incidents.select(F.explode(split_list("crew_member_id_list", CREW_DELIMITERS)).alias("provider_id")).distinct()

