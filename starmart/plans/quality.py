"""Data-quality checks of the EMS mart and its staging tables.

Each check returns one row per finding. They run as ordinary Spark jobs
over whole tables: per-row checks are column expressions, per-report checks
are aggregations or joins keyed by report number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.gcs import GCS_COMPONENTS, is_unparsed
from starmart.functions.text import blank_to_null, boolean_token, normalize_code
from starmart.functions.timing import month_start, whole_minutes, whole_seconds
from starmart.sources.schemas import MILESTONE_CHAIN

# --------------------------------------------------------------------------- chronology


def chronology_flags(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Milestones earlier than the nearest preceding recorded milestone of the same row.

    Works per row (no shuffle): the chain becomes an array of (name, time),
    NULL times are dropped and each item is compared with the one before it.
    """
    keep = keep or ["pcr_number"]
    chain = F.filter(F.array(*[F.struct(F.lit(m).alias("name"), F.col(m).alias("t"))
                               for m in MILESTONE_CHAIN]), lambda x: x["t"].isNotNull())
    pairs = F.filter(
        F.transform(chain, lambda x, i: F.when(
            i > 0, F.struct(x.alias("cur"), F.element_at(chain, i).alias("prev")))),
        lambda p: p.isNotNull() & (p["cur"]["t"] < p["prev"]["t"]))
    flagged = rows.select(*keep, F.explode(pairs).alias("p"))
    return flagged.select(
        *keep,
        F.col("p.cur.name").alias("milestone"),
        F.col("p.prev.name").alias("previous_milestone"),
        whole_seconds(F.col("p.cur.t"), F.col("p.prev.t")).alias("seconds_early"))


def qa_chronology(latest: DataFrame) -> DataFrame:
    return chronology_flags(latest)


# --------------------------------------------------------------------------- pain score measure

def curated_transport_labels(curation: DataFrame) -> DataFrame:
    """Curated transport labels that expect a transport."""
    return (curation.where((F.col("source_type") == "transport") & F.col("is_transport_expected"))
            .select(F.col("label_raw").alias("__label")).distinct())


def trauma_cohort(latest: DataFrame, curation: DataFrame,
                  impression_prefixes: tuple[str, ...] = ("S", "T")) -> DataFrame:
    """Transports (by exact curated label) whose trimmed, upper-cased impression starts with a prefix."""
    imp = normalize_code("primary_impression_code")
    cond = None
    for p in impression_prefixes:
        c = imp.startswith(p)
        cond = c if cond is None else cond | c
    labels = F.broadcast(curated_transport_labels(curation))
    return (latest.where(cond)
            .join(labels, F.col("transport_disposition") == F.col("__label"), "left_semi"))


def pain_scored_reports(vitals: DataFrame) -> DataFrame:
    """Report numbers with a vital-sign row carrying a time and a pain score."""
    return (vitals.where(F.col("pcr_number").isNotNull() & F.col("vital_taken_time").isNotNull()
                         & F.col("pain_score").isNotNull())
            .select("pcr_number").distinct())


def qa_missing_pain_score(latest: DataFrame, vitals: DataFrame, curation: DataFrame,
                          impression_prefixes: tuple[str, ...] = ("S", "T")) -> DataFrame:
    """Cohort reports with no pain score recorded."""
    cohort = trauma_cohort(latest, curation, impression_prefixes)
    return (cohort.join(pain_scored_reports(vitals), "pcr_number", "left_anti")
            .select("pcr_number", "unit_code", "primary_impression_code", "psap_call_time"))


def trauma_pain_compliance(latest: DataFrame, vitals: DataFrame, curation: DataFrame) -> DataFrame:
    """Monthly share of cohort reports with a pain score, per unit."""
    cohort = trauma_cohort(latest, curation).where(F.col("psap_call_time").isNotNull())
    scored = pain_scored_reports(vitals).withColumn("__scored", F.lit(True))
    rows = (cohort.join(scored, "pcr_number", "left")
            .select(normalize_code("unit_code").alias("unit"),
                    month_start("psap_call_time").alias("month"), "__scored"))
    out = rows.groupBy("unit", "month").agg(
        F.count(F.lit(1)).alias("n_cohort"),
        F.count("__scored").alias("n_with_pain_score"))
    return out.withColumn("rate", F.col("n_with_pain_score") / F.col("n_cohort"))


# --------------------------------------------------------------------------- vitals checks

def qa_duplicate_vitals(measurements: DataFrame) -> DataFrame:
    """Keys measured two or more times before deduplication, with the number of distinct values."""
    return (measurements.groupBy("pcr_number", "vital_type_code", "vital_taken_time")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct(F.struct("value_numeric", "value_text")).alias("n_values"))
            .where(F.col("n_rows") >= 2))


def qa_gcs_total_mismatch(fact_vital_codes: DataFrame) -> DataFrame:
    """Times where the recorded GCS total differs from the sum of the scored components."""
    codes = ("gcs_eye", "gcs_verbal", "gcs_motor", "gcs_total")
    rows = fact_vital_codes.where(F.col("vital_type_code").isin(*codes))
    wide = rows.groupBy("pcr_number", "vital_taken_time").agg(
        *[F.max(F.when(F.col("vital_type_code") == c, F.col("value_numeric"))).cast("int").alias(c)
          for c in codes])
    total = F.col("gcs_eye") + F.col("gcs_verbal") + F.col("gcs_motor")
    return (wide.where(F.col("gcs_eye").isNotNull() & F.col("gcs_verbal").isNotNull()
                       & F.col("gcs_motor").isNotNull() & F.col("gcs_total").isNotNull())
            .withColumn("component_sum", total.cast("int"))
            .where(F.col("gcs_total") != F.col("component_sum")))


def qa_unparsed_gcs(vitals: DataFrame) -> DataFrame:
    """GCS component texts that parse to nothing and so score the worst value."""
    base = vitals.where(F.col("pcr_number").isNotNull() & F.col("vital_taken_time").isNotNull())
    items = F.array(*[F.when(is_unparsed(comp, comp),
                             F.struct(F.lit(comp).alias("component"), F.col(comp).alias("raw_text")))
                      for comp in GCS_COMPONENTS])
    return (base.select(F.inline(F.filter(items, lambda x: x.isNotNull())))
            .groupBy("component", "raw_text").agg(F.count(F.lit(1)).alias("n_rows")))


def qa_unrecognized_flags(vitals: DataFrame, procedures: DataFrame) -> DataFrame:
    """Yes/no field values that match no recognised token."""
    def unrecognized(df: DataFrame, col: str) -> DataFrame:
        return (df.where(F.col(col).isNotNull() & boolean_token(col).isNull())
                .select(F.lit(col).alias("source_column"), F.col(col).alias("raw_value")))
    rows = (unrecognized(vitals, "obtained_prior_care")
            .unionByName(unrecognized(procedures, "successful"))
            .unionByName(unrecognized(procedures, "prior_to_ems")))
    return rows.groupBy("source_column", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))


# --------------------------------------------------------------------------- dispositions

def qa_disposition_conflicts(latest: DataFrame, dim_disposition: DataFrame) -> DataFrame:
    """Transport expected without a destination, or a destination where none is expected."""
    members = dim_disposition.where(F.col("source_type") == "transport").select(
        F.col("label_raw").alias("__label"), F.col("is_transport_expected").alias("__expected"))
    rows = latest.join(members, F.col("transport_disposition") == F.col("__label"), "inner")
    dest = blank_to_null("destination_code").isNotNull()
    rule = (F.when(F.col("__expected") & ~dest, F.lit("transport_without_destination"))
            .when(dest & ~F.col("__expected"), F.lit("destination_without_transport")))
    return rows.select("pcr_number", rule.alias("rule")).where(F.col("rule").isNotNull())


def qa_contact_contradictions(latest: DataFrame, curation: DataFrame,
                              measurements: DataFrame) -> DataFrame:
    """'No patient contact' reports that record a contact time or vital signs."""
    labels = F.broadcast(
        curation.where((F.col("source_type") == "unit") & (F.col("slug") == "no_contact"))
        .select(F.col("label_raw").alias("__label")).distinct())
    scope = latest.join(labels, F.col("unit_disposition") == F.col("__label"), "left_semi")
    with_contact = (scope.where(F.col("unit_pt_contact_time").isNotNull())
                    .select("pcr_number", F.lit("contact_time_recorded").alias("rule")))
    with_vitals = (scope.join(measurements.select("pcr_number").distinct(), "pcr_number", "left_semi")
                   .select("pcr_number", F.lit("vitals_recorded").alias("rule")))
    return with_contact.unionByName(with_vitals)


def qa_uncurated_dispositions(dim_disposition: DataFrame, curation: DataFrame,
                              latest: DataFrame) -> DataFrame:
    """Automatically added labels awaiting curation, with how many latest versions use them."""
    members = dim_disposition.join(curation.select("source_type", "label_raw").distinct(),
                                   ["source_type", "label_raw"], "left_anti")
    used = (latest.select(F.inline(F.array(
        F.struct(F.lit("transport").alias("source_type"), F.col("transport_disposition").alias("label_raw")),
        F.struct(F.lit("unit").alias("source_type"), F.col("unit_disposition").alias("label_raw")))))
        .where(F.col("label_raw").isNotNull())
        .groupBy("source_type", "label_raw").agg(F.count(F.lit(1)).alias("n_reports")))
    return (members.join(used, ["source_type", "label_raw"], "left")
            .select("source_type", "label_raw", "slug",
                    F.coalesce("n_reports", F.lit(0)).cast("bigint").alias("n_reports")))


# --------------------------------------------------------------------------- orphans, missing values

def qa_orphan_records(vitals: DataFrame, procedures: DataFrame, incidents: DataFrame) -> DataFrame:
    """Vital-sign and procedure rows whose report number matches no staged incident exactly."""
    known = incidents.select("pcr_number").distinct()

    def orphans(df: DataFrame, source: str) -> DataFrame:
        # Counted first: a report number on very many rows joins as one row.
        return (df.where(F.col("pcr_number").isNotNull())
                .groupBy("pcr_number").agg(F.count(F.lit(1)).alias("n_rows"))
                .join(known, "pcr_number", "left_anti")
                .select(F.lit(source).alias("source"), "pcr_number", "n_rows"))
    return orphans(vitals, "vitals").unionByName(orphans(procedures, "procedures"))


def missing_value_profile(df: DataFrame, table_name: str) -> DataFrame:
    """NULL and blank counts for every column of one table, in one aggregation."""
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        blank = F.count_if(F.trim(F.col(c)) == F.lit("")) if types[c] == "string" else F.lit(0)
        aggs.append(blank.cast("bigint").alias(f"b__{c}"))
    wide = df.agg(*aggs)
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("n_null"),
                               F.col(f"b__{c}").alias("n_blank")) for c in df.columns])
    return (wide.select(F.lit(table_name).alias("table_name"), F.col("__n").alias("n_rows"),
                        F.inline(items))
            .select("table_name", "column_name", "n_rows", "n_null", "n_blank",
                    F.try_divide("n_null", "n_rows").alias("null_rate")))


# --------------------------------------------------------------------------- durations

DEFAULT_DURATION_BOUNDS = {
    "turnout": ("unit_dispatch_time", "unit_enroute_time", 0, 600),
    "response": ("psap_call_time", "unit_arrival_time", 0, 3600),
    "scene": ("unit_arrival_time", "unit_left_scene_time", 0, 7200),
    "transport": ("unit_left_scene_time", "unit_arrive_dest_time", 0, 7200),
}


def qa_extreme_durations(latest: DataFrame, bounds: dict | None = None) -> DataFrame:
    """Intervals outside caller-given bounds: name -> (earlier, later, lower, upper) seconds."""
    bounds = bounds or DEFAULT_DURATION_BOUNDS
    items = []
    for name, (a, b, lo, hi) in bounds.items():
        s = whole_seconds(a, b)
        items.append(F.when(s.isNotNull() & ((s < lo) | (s > hi)),
                            F.struct(F.lit(name).alias("interval"), s.alias("seconds"))))
    return latest.select("pcr_number", F.inline(F.filter(F.array(*items), lambda x: x.isNotNull())))


# --------------------------------------------------------------------------- encounter window

def qa_events_outside_encounter(latest: DataFrame, vitals: DataFrame,
                                procedures: DataFrame) -> DataFrame:
    """Vital signs and procedures timed before the call or after the unit returned to service."""
    def events(df: DataFrame, time_col: str, source: str) -> DataFrame:
        return (df.where(F.col("pcr_number").isNotNull() & F.col(time_col).isNotNull())
                .select("pcr_number", F.col(time_col).alias("event_time")).distinct()
                .withColumn("source", F.lit(source)))
    ev = events(vitals, "vital_taken_time", "vitals").unionByName(
        events(procedures, "procedure_time", "procedures"))
    bounds = latest.select("pcr_number", "psap_call_time", "unit_in_service_time")
    j = ev.join(bounds, "pcr_number", "inner")
    t = F.col("event_time")
    items = F.array(
        F.when(t < F.col("psap_call_time"), F.struct(
            F.lit("before_call").alias("position"),
            whole_minutes(t, "psap_call_time").alias("minutes_outside"))),
        F.when(t > F.col("unit_in_service_time"), F.struct(
            F.lit("after_in_service").alias("position"),
            whole_minutes("unit_in_service_time", t).alias("minutes_outside"))))
    return j.select("source", "pcr_number", "event_time",
                    F.inline(F.filter(items, lambda x: x.isNotNull())))


# --------------------------------------------------------------------------- version audits

def qa_null_versions(incidents: DataFrame) -> DataFrame:
    """Reports with at least one unstamped version, which blocks later corrections."""
    return (incidents.groupBy("pcr_number")
            .agg(F.count(F.lit(1)).alias("n_versions"),
                 F.count_if(F.col("last_modified").isNull()).alias("n_null_versions"),
                 F.max("last_modified").alias("max_version"))
            .where(F.col("n_null_versions") > 0))


def export_revision_audit(incidents: DataFrame) -> DataFrame:
    """How each report was revised across exports, and whether an older version arrived late.

    Rows are first combined per (report, export); the late-version test then
    runs a window over a report's exports only, so a report with many rows
    still yields a short window.
    """
    per_export = incidents.groupBy("pcr_number", "exported_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("last_modified").alias("lo"),
        F.max("last_modified").alias("hi"))
    w = Window.partitionBy("pcr_number").orderBy("exported_at").rowsBetween(
        Window.unboundedPreceding, -1)
    flagged = per_export.withColumn("__late", F.col("lo") < F.max("hi").over(w))
    versions = incidents.groupBy("pcr_number").agg(
        F.countDistinct("last_modified").alias("n_versions"),
        F.min("last_modified").alias("__lo"), F.max("last_modified").alias("__hi"))
    summary = flagged.groupBy("pcr_number").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_exports"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        F.coalesce(F.max("__late"), F.lit(False)).alias("late_version"))
    return summary.join(versions, "pcr_number").select(
        "pcr_number", "n_rows", "n_versions", "n_exports", "first_exported_at", "last_exported_at",
        whole_seconds("__lo", "__hi").alias("revision_span_seconds"), "late_version")


def code_variant_report(incidents: DataFrame) -> DataFrame:
    """Raw unit and destination codes that differ from their normalized form."""
    items = F.array(
        F.struct(F.lit("unit").alias("code_type"), F.col("unit_code").alias("raw_code")),
        F.struct(F.lit("destination").alias("code_type"), F.col("destination_code").alias("raw_code")))
    rows = (incidents.select(F.inline(items))
            .where(F.col("raw_code").isNotNull() & (F.col("raw_code") != normalize_code("raw_code"))))
    return (rows.groupBy("code_type", "raw_code").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("code_type", "raw_code", normalize_code("raw_code").alias("normalized_code"),
                    "n_rows"))


# --------------------------------------------------------------------------- summary

# What the rules that ``qa_flag_summary`` counts read of a report, besides its number.
FLAGGED_COLUMNS = (*MILESTONE_CHAIN, *[c for c in (
    "psap_call_time", "unit_pt_contact_time", "unit_code", "primary_impression_code", "destination_code",
    "transport_disposition", "unit_disposition") if c not in MILESTONE_CHAIN])


def qa_flag_summary(latest: DataFrame, flags: dict[str, DataFrame]) -> DataFrame:
    """Flags per rule and month of the report's call.

    ``flags`` maps a rule name to a DataFrame of (pcr_number) rows, or to a
    DataFrame with a ``rule`` column naming the rule of each row.
    """
    parts = []
    for name, df in flags.items():
        rule: Column = F.col("rule") if "rule" in df.columns else F.lit(name)
        parts.append(df.select("pcr_number", rule.alias("rule")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    months = latest.select("pcr_number", month_start("psap_call_time").alias("month"))
    return (rows.join(months, "pcr_number", "left")
            .groupBy("rule", "month")
            .agg(F.count(F.lit(1)).alias("n_flags"), F.countDistinct("pcr_number").alias("n_reports")))


# --------------------------------------------------------------------------- export audits

def export_duplicate_audit(table: DataFrame, table_name: str) -> DataFrame:
    """Rows and distinct rows per export file; repeats reveal a file loaded twice."""
    per_row = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("__c"))
    return (per_row.groupBy("export_file")
            .agg(F.sum("__c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .select(F.lit(table_name).alias("table_name"), "export_file", "n_rows", "n_distinct",
                    (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated")))


def missing_export_days(table: DataFrame, table_name: str) -> DataFrame:
    """Calendar days strictly between the first and last export day with no export."""
    days = table.select(F.to_date("exported_at").alias("d")).distinct()
    span = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    inner = F.when(F.datediff("hi", "lo") >= 2,
                   F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1)))
    every = span.select(F.explode(inner).alias("d"))
    return (every.join(days, "d", "left_anti")
            .select(F.lit(table_name).alias("table_name"), F.col("d").alias("missing_date")))


# --------------------------------------------------------------------------- lists and identifiers

def explode_delimited_lists(incidents: DataFrame, procedures: DataFrame, vitals: DataFrame) -> DataFrame:
    """Positioned items of the secondary impression, complication and GCS qualifier lists."""
    from starmart.operators.reshape import explode_list

    parts = [
        (incidents, "secondary_impression_code_list", "last_modified", "secondary_impression"),
        (procedures, "complication_list", "procedure_time", "complication"),
        (vitals, "gcs_qualifier_list", "vital_taken_time", "gcs_qualifier"),
    ]
    out = None
    for df, col, time_col, name in parts:
        rows = explode_list(df.where(F.col(col).isNotNull()), col,
                            [F.lit(name).alias("list_name"), "pcr_number",
                             F.col(time_col).alias("event_time")])
        out = rows if out is None else out.unionByName(rows)
    return out


# Identifying incident columns replaced by keyed hashes before data leaves the secure zone.
IDENTIFYING_COLUMNS = ("incident_number", "crew_member_id_list", "scene_postal_code")


def hash_identifiers(df: DataFrame, secret: str, cols=IDENTIFYING_COLUMNS) -> DataFrame:
    """Replace identifying columns with the hex SHA-256 of secret + value (NULL stays NULL).

    Equal values hash equally, so joins and counts on the hashed columns
    still work; the originals and the secret appear nowhere in the output. The
    secret is the value of a subquery, so that no query plan shows it.
    """
    hidden = df.sparkSession.createDataFrame([(secret,)], "secret string").scalar()
    out = [F.sha2(F.concat(hidden, F.col(c)), 256).alias(c) if c in cols else F.col(c)
           for c in df.columns]
    return df.select(*out)
