"""Runnable jobs: each takes a session and a folder of input tables and returns a DataFrame.

These are the entry points a data team schedules or calls from a notebook.
Each reads only the tables it needs (Catalyst prunes columns and pushes
filters into the scans) and leaves execution to Spark; nothing is collected
to the driver.
"""

from __future__ import annotations

import secrets
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.timing import hour_start
from starmart.plans import dimensions as dims
from starmart.operators import snapshots
from starmart.plans import analytics, busy, corrections, facts, flat, history, mart, providers, quality, reports
from starmart.plans.versions import latest_incident_versions, latest_versions_first_exported, latest_versions_once
from starmart.session import new_work_dir
from starmart.sources import exports, strict
from starmart.sources.tables import Tables


def _latest(t: Tables) -> DataFrame:
    return latest_incident_versions(t.pcr_incidents)


def _incident_dims(t: Tables):
    inc = t.pcr_incidents
    return (dims.build_dim_unit(inc), dims.build_dim_destination(inc),
            dims.build_dim_disposition(inc, t.disposition_curation))


# --------------------------------------------------------------------------- dimensions

def build_dim_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit dimension from every staged incident version."""
    return dims.build_dim_unit(Tables(spark, tables_dir).pcr_incidents)


def build_dim_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination dimension with one display name per code."""
    return dims.build_dim_destination(Tables(spark, tables_dir).pcr_incidents)


def build_dim_disposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated dispositions extended with every unseen label."""
    t = Tables(spark, tables_dir)
    return dims.build_dim_disposition(t.pcr_incidents, t.disposition_curation)


def build_dim_vital_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement types from the catalog, scale family validated."""
    return dims.build_dim_vital_type(Tables(spark, tables_dir).vital_type_catalog)


def build_dim_procedure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Procedure dimension with one description per code."""
    return dims.build_dim_procedure(Tables(spark, tables_dir).pcr_procedures)


def build_provider_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report-to-crew-member links from each report's latest crew list."""
    return dims.provider_links(_latest(Tables(spark, tables_dir)))


def merge_provider_links(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge all exports into the stored crew bridge (a new one without ``root``); lists current and dropped links."""
    return providers.merge_provider_links(spark, root or new_work_dir(spark, "providers"),
                                          Tables(spark, tables_dir).pcr_incidents)


def provider_dimension(spark: SparkSession, tables_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """Crew members of all report versions with stable keys; ``stored`` members keep theirs."""
    return dims.build_dim_provider(dims.crew_members(Tables(spark, tables_dir).pcr_incidents), stored)


def assign_unit_keys_by_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit members with the export that first brought them and their stable key."""
    dim = dims.build_dim_unit(Tables(spark, tables_dir).pcr_incidents, keep_first_seen=True)
    return dim.select("unit_code", dims.FIRST_SEEN, "unit_key")


# --------------------------------------------------------------------------- facts

def load_fact_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident fact: latest version per report with its four dimension keys."""
    t = Tables(spark, tables_dir)
    unit, dest, disp = _incident_dims(t)
    return facts.fact_incident(_latest(t), unit, dest, disp)


def _keyed_incidents(t: Tables) -> DataFrame:
    unit, dest, disp = _incident_dims(t)
    return facts.resolve_incident_keys(t.pcr_incidents, unit, dest, disp)


def merge_incident_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident fact after applying every export, in export order, newer versions winning."""
    return facts.merge_incident_batches(_keyed_incidents(Tables(spark, tables_dir)))


def load_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export batch: rows read, reports in it, and reports inserted, updated or unchanged."""
    t = Tables(spark, tables_dir)
    inc = t.pcr_incidents
    read = inc.groupBy("exported_at").agg(F.count(F.lit(1)).alias("n_read"))
    actions = facts.incident_batch_actions(_keyed_incidents(t))
    a = F.col("_action")
    per_batch = actions.groupBy("exported_at").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.count_if(a == "inserted").alias("n_inserted"),
        F.count_if(a == "updated").alias("n_updated"),
        F.count_if(a == "unchanged").alias("n_unchanged"))
    return read.join(per_batch, "exported_at", "inner").select(
        "exported_at", "n_read", "n_candidates", "n_inserted", "n_updated", "n_unchanged")


def _fact_vital(t: Tables, batch: str | None = None, together: dict[str, Column] | None = None) -> DataFrame:
    return facts.vital_fact_rows(t.pcr_vitals, dims.build_dim_vital_type(t.vital_type_catalog), batch, together)


def _measurements(t: Tables) -> DataFrame:
    """Every measurement, also those that the vital fact leaves out for a better one of its key."""
    return facts.vital_measurements(t.pcr_vitals, dims.build_dim_vital_type(t.vital_type_catalog))


def load_fact_vital(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vital fact: one measurement per report, type and time."""
    return _fact_vital(Tables(spark, tables_dir))


def merge_vital_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vital fact after applying every export in order, strictly newer measurements winning."""
    return _fact_vital(Tables(spark, tables_dir), "exported_at")


def load_fact_procedure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Procedure fact: newest version per report, procedure and time."""
    t = Tables(spark, tables_dir)
    procs = t.pcr_procedures
    return facts.fact_procedure(procs, dims.build_dim_procedure(procs))


# --------------------------------------------------------------------------- reports

def incident_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard response intervals of every report."""
    return reports.incident_intervals(_latest(Tables(spark, tables_dir)))


def response_time_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and response times by unit service level and month."""
    t = Tables(spark, tables_dir)
    return reports.response_time_rollup(_latest(t), dims.build_dim_unit(t.pcr_incidents))


def response_percentiles_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact response-time percentiles per unit and month."""
    return reports.response_percentiles_by_unit(_latest(Tables(spark, tables_dir)))


def transport_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome category per report."""
    t = Tables(spark, tables_dir)
    disp = dims.build_dim_disposition(t.pcr_incidents, t.disposition_curation)
    return reports.transport_outcome(_latest(t), disp)


def incident_report_subtotals(spark: SparkSession, tables_dir: str,
                              attributes: tuple[str, ...] = reports.REPORT_ATTRIBUTES) -> DataFrame:
    """Reports and response times by any of month, service level, destination and outcome, with all subtotals."""
    t = Tables(spark, tables_dir)
    latest = latest_versions_first_exported(t.pcr_incidents, [
        "psap_call_time", "unit_arrival_time", "unit_code", "destination_code", "transport_disposition", "unit_disposition"])
    rows = reports.report_attributes(latest, dims.destination_members(t.pcr_incidents), t.disposition_curation)
    return reports.report_subtotals(rows, attributes)


def unit_response_compliance(spark: SparkSession, tables_dir: str, target_s: int = 480) -> DataFrame:
    """Monthly share of responses within a target time, per unit."""
    incidents = Tables(spark, tables_dir).pcr_incidents
    latest = latest_versions_first_exported(incidents, ["unit_code", *reports.INTERVALS["response_s"]])
    return reports.unit_response_compliance(latest, dims.build_dim_unit(incidents), target_s)


def hourly_demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports by weekday and hour of the call."""
    return reports.hourly_demand_profile(_latest(Tables(spark, tables_dir)))


def destination_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transports and hand-off times per destination and month."""
    return reports.destination_volume(_latest(Tables(spark, tables_dir)))


def disposition_mix_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each outcome category per unit and month."""
    t = Tables(spark, tables_dir)
    latest = _latest(t)
    disp = dims.build_dim_disposition(t.pcr_incidents, t.disposition_curation)
    return reports.disposition_mix_by_unit(latest, reports.transport_outcome(latest, disp))


def top_impressions_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten primary impressions per month."""
    return reports.top_impressions_by_month(_latest(Tables(spark, tables_dir)))


def postal_code_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and transports per postal code and month, ranked."""
    return reports.postal_code_demand(_latest(Tables(spark, tables_dir)))


def cancel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canceled responses by who canceled."""
    return reports.cancel_summary(_latest(Tables(spark, tables_dir)))


def multi_patient_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents with several patient reports."""
    return reports.multi_patient_incidents(_latest(Tables(spark, tables_dir)))


def impression_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secondary impressions per primary impression."""
    return reports.impression_cooccurrence(_latest(Tables(spark, tables_dir)))



# --------------------------------------------------------------------------- quality checks

def _vitals_with_codes(t: Tables, together: dict[str, Column] | None = None) -> DataFrame:
    return analytics.with_type_codes(_fact_vital(t, together=together), dims.build_dim_vital_type(t.vital_type_catalog))


def _hourly_vitals(t: Tables) -> DataFrame:
    """Measurements with their clock ``hour``, those of a report's hour together."""
    return _vitals_with_codes(t, {"pcr_number": F.col("pcr_number"), "hour": hour_start("vital_taken_time")})


def _procedures_with_codes(t: Tables) -> DataFrame:
    dim = dims.build_dim_procedure(t.pcr_procedures)
    return analytics.with_procedure_codes(facts.fact_procedure(t.pcr_procedures, dim), dim)


def qa_chronology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Milestones recorded earlier than the preceding recorded milestone."""
    return quality.qa_chronology(_latest(Tables(spark, tables_dir)))


def qa_missing_pain_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trauma transports with no pain score recorded."""
    t = Tables(spark, tables_dir)
    return quality.qa_missing_pain_score(_latest(t), t.pcr_vitals, t.disposition_curation)


def trauma_pain_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly pain-score compliance of trauma transports per unit."""
    t = Tables(spark, tables_dir)
    return quality.trauma_pain_compliance(_latest(t), t.pcr_vitals, t.disposition_curation)


def qa_duplicate_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated measurements of one report, type and time before deduplication."""
    t = Tables(spark, tables_dir)
    return quality.qa_duplicate_vitals(
        facts.vital_measurements(t.pcr_vitals, dims.build_dim_vital_type(t.vital_type_catalog)))


def qa_gcs_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GCS totals that differ from the sum of their components."""
    return quality.qa_gcs_total_mismatch(_vitals_with_codes(Tables(spark, tables_dir)))


def qa_unparsed_gcs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GCS texts that parse to no digit or keyword."""
    return quality.qa_unparsed_gcs(Tables(spark, tables_dir).pcr_vitals)


def qa_unrecognized_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yes/no values matching no recognised token."""
    t = Tables(spark, tables_dir)
    return quality.qa_unrecognized_flags(t.pcr_vitals, t.pcr_procedures)


def qa_disposition_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transport disposition and destination that disagree."""
    t = Tables(spark, tables_dir)
    disp = dims.build_dim_disposition(t.pcr_incidents, t.disposition_curation)
    return quality.qa_disposition_conflicts(_latest(t), disp)


def qa_contact_contradictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'No patient contact' reports with a contact time or vital signs."""
    t = Tables(spark, tables_dir)
    return quality.qa_contact_contradictions(_latest(t), t.disposition_curation, _measurements(t))


def qa_uncurated_dispositions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automatically added disposition labels awaiting curation."""
    t = Tables(spark, tables_dir)
    disp = dims.build_dim_disposition(t.pcr_incidents, t.disposition_curation)
    return quality.qa_uncurated_dispositions(disp, t.disposition_curation, _latest(t))


def qa_orphan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vital-sign and procedure rows whose report has no staged incident."""
    t = Tables(spark, tables_dir)
    return quality.qa_orphan_records(t.pcr_vitals, t.pcr_procedures, t.pcr_incidents)


def qa_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and blank profile of every staging column."""
    t = Tables(spark, tables_dir)
    out = None
    for name in ("pcr_incidents", "pcr_vitals", "pcr_procedures"):
        part = quality.missing_value_profile(getattr(t, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def qa_extreme_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response intervals outside the default bounds."""
    return quality.qa_extreme_durations(_latest(Tables(spark, tables_dir)))


def qa_events_outside_encounter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vital signs and procedures timed outside the call."""
    t = Tables(spark, tables_dir)
    return quality.qa_events_outside_encounter(_latest(t), t.pcr_vitals, t.pcr_procedures)


def qa_null_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports with an unstamped version."""
    return quality.qa_null_versions(Tables(spark, tables_dir).pcr_incidents)


def export_revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revision history per report, flagging versions that arrived late."""
    return quality.export_revision_audit(Tables(spark, tables_dir).pcr_incidents)


def code_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw codes that differ from their normalized form."""
    return quality.code_variant_report(Tables(spark, tables_dir).pcr_incidents)


def qa_flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags per quality rule and month."""
    t = Tables(spark, tables_dir)
    latest = latest_versions_once(t.pcr_incidents, quality.FLAGGED_COLUMNS)
    disp = dims.build_dim_disposition(t.pcr_incidents, t.disposition_curation)
    durations = quality.qa_extreme_durations(latest)
    flags = {
        "chronology": quality.qa_chronology(latest),
        "missing_pain_score": quality.qa_missing_pain_score(latest, t.pcr_vitals,
                                                            t.disposition_curation),
        "conflicts": quality.qa_disposition_conflicts(latest, disp),
        "contradictions": quality.qa_contact_contradictions(latest, t.disposition_curation,
                                                            _measurements(t)),
        "durations": durations.select("pcr_number",
                                      F.concat(F.lit("duration_"), F.col("interval")).alias("rule")),
    }
    return quality.qa_flag_summary(latest, flags)


def export_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows per staging table and export file."""
    t = Tables(spark, tables_dir)
    out = None
    for name in ("pcr_incidents", "pcr_vitals", "pcr_procedures"):
        part = quality.export_duplicate_audit(getattr(t, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def missing_export_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without an export, per staging table."""
    t = Tables(spark, tables_dir)
    out = None
    for name in ("pcr_incidents", "pcr_vitals", "pcr_procedures"):
        part = quality.missing_export_days(getattr(t, name), name)
        out = part if out is None else out.unionByName(part)
    return out


# --------------------------------------------------------------------------- vitals and procedures

def first_vitals_per_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First measurement of each vital type per report."""
    return analytics.first_vitals_per_report(_hourly_vitals(Tables(spark, tables_dir)))


def vitals_at_handoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last measurement of each type at or before transfer of care."""
    t = Tables(spark, tables_dir)
    return analytics.vitals_at_handoff(t.pcr_vitals, dims.build_dim_vital_type(t.vital_type_catalog), _latest(t))


def vital_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change between consecutive numeric measurements."""
    return analytics.vital_trends(_hourly_vitals(Tables(spark, tables_dir)))


def vital_type_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statistics of each numeric vital type."""
    return analytics.vital_type_monthly_summary(_vitals_with_codes(Tables(spark, tables_dir)))


def pain_score_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First versus last pain score per report."""
    return analytics.pain_score_change(_vitals_with_codes(Tables(spark, tables_dir)))


def approx_vital_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of each numeric vital type."""
    return analytics.approx_vital_quantiles(_vitals_with_codes(Tables(spark, tables_dir)))


def procedure_success_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success rate of each procedure by performer role."""
    return analytics.procedure_success_rates(_procedures_with_codes(Tables(spark, tables_dir)))


def procedure_complications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complications per procedure."""
    return analytics.procedure_complications(_procedures_with_codes(Tables(spark, tables_dir)))


def procedures_per_impression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Procedures per primary impression."""
    t = Tables(spark, tables_dir)
    return analytics.procedures_per_impression(_procedures_with_codes(t), _latest(t))


def crew_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, transports and procedures per crew member and month."""
    t = Tables(spark, tables_dir)
    latest = _latest(t)
    dim = dims.build_dim_procedure(t.pcr_procedures)
    return analytics.crew_workload(dims.provider_links(latest), latest,
                                   facts.fact_procedure(t.pcr_procedures, dim))


def unit_busy_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy seconds per unit and day, overlapping calls counted once."""
    return busy.unit_busy_time(_latest(Tables(spark, tables_dir)))


def peak_concurrent_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak number of simultaneously busy units per clock hour."""
    return busy.peak_concurrent_units(_latest(Tables(spark, tables_dir)))


# --------------------------------------------------------------------------- sketches

def approx_response_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate response-time percentiles per unit and month."""
    return analytics.approx_response_percentiles(
        reports.with_intervals(_latest(Tables(spark, tables_dir))))


def approx_distinct_reports_by_postal_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reports per postal code and month."""
    return analytics.approx_distinct_reports_by_postal_code(Tables(spark, tables_dir).pcr_incidents)


def approx_top_dispatch_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatch reasons with a large share of each month's calls."""
    return analytics.top_dispatch_reasons(_latest(Tables(spark, tables_dir)))


# --------------------------------------------------------------------------- case review

def report_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of each report that changed between exports, with first and last value."""
    return history.report_field_changes(Tables(spark, tables_dir).pcr_incidents)


def report_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report's milestones, vital signs and procedures in time order, with gaps."""
    t = Tables(spark, tables_dir)
    members = dims.build_dim_procedure(t.pcr_procedures)
    procedures = facts.fact_procedure(t.pcr_procedures, members).join(
        members.withColumnRenamed("procedure_description", "member_description"), "procedure_key")
    return history.report_timeline(t.pcr_incidents, _vitals_with_codes(t), procedures)


# --------------------------------------------------------------------------- raw exports

def land_raw_exports(spark: SparkSession, tables_dir: str, load_id: int = 1) -> DataFrame:
    """Every raw export data record as untyped fields with file, line and load lineage."""
    return exports.land_raw(Tables(spark, tables_dir).export_lines, load_id)


def ingest_incident_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw incident records typed into the staged incident layout."""
    return exports.ingest_exports(Tables(spark, tables_dir).export_lines, "incident_list")


def ingest_vital_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw vital-sign records typed into the staged vitals layout."""
    return exports.ingest_exports(Tables(spark, tables_dir).export_lines, "vitals")


def ingest_procedure_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw procedure records typed into the staged procedure layout."""
    return exports.ingest_exports(Tables(spark, tables_dir).export_lines, "procedures")


def quarantine_export_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records that typing rejects, with the first rule broken."""
    return exports.quarantine_rejects(Tables(spark, tables_dir).export_lines)


def load_exports_strict(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load export files by column position, each whole or not at all; one log row per file."""
    return strict.load_exports_strict(Tables(spark, tables_dir).export_lines, root or new_work_dir(spark, "strict"))


def check_export_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header drift of every export file against its staged layout."""
    return exports.check_export_headers(Tables(spark, tables_dir).export_lines)


# --------------------------------------------------------------------------- mart load

def _mart_inputs(t: Tables) -> dict:
    return dict(incidents=t.pcr_incidents, vitals=t.pcr_vitals, procedures=t.pcr_procedures,
                curation=t.disposition_curation, catalog=t.vital_type_catalog)


def promote_mart(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    """Load staging into a validated mart and publish it; rows per mart table.

    An existing mart at ``mart_root`` is merged into. Without ``mart_root`` a new mart
    is built in a fresh folder under the shared storage folder.
    """
    root = mart_root or new_work_dir(spark, "mart")
    loaded = mart.promote(spark, root, **_mart_inputs(Tables(spark, tables_dir)))
    return loaded.select("table_name", F.col("n_after").alias("n_rows"))


def validate_mart_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint report of a freshly built mart: rows checked and violations per constraint."""
    i = _mart_inputs(Tables(spark, tables_dir))
    d = mart.materialize(mart.build_dimensions(i["incidents"], i["catalog"], i["curation"],
                                               i["procedures"]))
    f = mart.materialize(mart.build_facts(d, i["incidents"], i["vitals"], i["procedures"]))
    return mart.validate({**d, **f})


def publish_mart_snapshot(spark: SparkSession, tables_dir: str,
                          mart_root: str | None = None) -> DataFrame:
    """Publish the loaded mart as a new snapshot; lists each table's current and previous snapshot."""
    root = mart_root or new_work_dir(spark, "mart")
    before = snapshots.published_tables(spark, root)
    counts = promote_mart(spark, tables_dir, root)
    after = snapshots.published_tables(spark, root)
    rows = [(name, after[name].slices, before[name].slices if before else None) for name in sorted(after)]
    paths = spark.createDataFrame(rows, "table_name string, snapshot map<string,string>, previous_snapshot map<string,string>")
    return paths.join(counts, "table_name")


def apply_disposition_curation(spark: SparkSession, tables_dir: str, mart_root: str | None = None) -> DataFrame:
    """Pass curated disposition labels on to stored incidents; lists the reports whose disposition moved.

    Without ``mart_root`` a new mart of incidents is loaded first.
    """
    t = Tables(spark, tables_dir)
    root = mart_root or new_work_dir(spark, "mart")
    if not mart_root:
        mart.promote(spark, root, **_mart_inputs(t) | {"vitals": t.pcr_vitals.limit(0),
                                                       "procedures": t.pcr_procedures.limit(0)})
    return corrections.apply_curation(spark, root, t.disposition_curation)


def withdraw_faulty_exports(spark: SparkSession, tables_dir: str, mart_root: str | None = None,
                            since: datetime = datetime(2025, 6, 1), until: datetime = datetime(2025, 7, 1)) -> DataFrame:
    """Take a period's exports back out of the mart; lists the fact rows removed or set back.

    Without ``mart_root`` a new mart is loaded first.
    """
    t = Tables(spark, tables_dir)
    root = mart_root or new_work_dir(spark, "mart")
    if not mart_root:
        mart.promote(spark, root, **_mart_inputs(t))
    return corrections.withdraw_exports(spark, root, t.pcr_incidents, t.pcr_vitals, t.pcr_procedures, since, until)


def build_analysis_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One flat row per report from the whole mart, stored as a new snapshot under ``root`` and read back."""
    t = Tables(spark, tables_dir)
    types, codes = dims.build_dim_vital_type(t.vital_type_catalog), dims.build_dim_procedure(t.pcr_procedures)
    table = flat.analysis_table(
        t.pcr_incidents, dims.build_dim_destination(t.pcr_incidents), t.disposition_curation,
        analytics.with_type_codes(facts.vital_fact_rows(t.pcr_vitals, types), types),
        facts.fact_procedure(t.pcr_procedures, codes))
    return spark.read.schema(table.schema).parquet(
        snapshots.write_snapshot(table, root or new_work_dir(spark, "analysis")))


# --------------------------------------------------------------------------- lists and privacy

def explode_delimited_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positioned items of the delimited list columns of all three staging tables."""
    t = Tables(spark, tables_dir)
    return quality.explode_delimited_lists(t.pcr_incidents, t.pcr_procedures, t.pcr_vitals)


HASH_SECRET_CONF = "spark.starmart.hashSecret"


def hash_identifiers(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Staged incidents with identifying columns replaced by keyed hashes.

    The secret comes from the argument or the session setting
    ``spark.starmart.hashSecret``. Without either, each call makes its own, so
    its hashes match each other but not those of other calls.
    """
    secret = secret or spark.conf.get(HASH_SECRET_CONF, None) or secrets.token_hex(32)
    return quality.hash_identifiers(Tables(spark, tables_dir).pcr_incidents, secret)
