"""Curated labels, withdrawn exports, strict loads and the flat analysis table. All small rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators import snapshots
from starmart.plans import corrections, flat, mart
from starmart.plans.dimensions import conform_schema
from starmart.session import new_work_dir
from starmart.sources import folders
from starmart.sources.schemas import INCIDENT_STAGE_DDL, LINEAGE_DDL
from starmart.sources.strict import load_exports_strict
from starmart.sources.tables import Tables

SINCE, UNTIL = dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 1)


def rows(df, *cols):
    return sorted(map(tuple, df.select(*cols or df.columns).collect()), key=str)


def incidents(spark, values, ddl):
    """Staged incidents of one export, NULL where nothing is given."""
    when = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    given = spark.createDataFrame(values, ddl).withColumn("export_file", F.lit("a.csv")).withColumn("exported_at", when)
    return conform_schema(given, f"{INCIDENT_STAGE_DDL}, {LINEAGE_DDL}")


def test_labels_move_to_the_curated_one_they_mean(spark, data_root):
    t, root = Tables(spark, f"{data_root}/sf0.001"), new_work_dir(spark, "mart")
    staged = incidents(spark, [("1", " TAKEN TO  ER ", None), ("2", "taken-to er", "Stood by"), ("3", "taken to er!", "stood_by"),
                               ("4", "\t--", ""), ("5", "Something else", "_unk")],
                       "pcr_number string, transport_disposition string, unit_disposition string")
    old, new = (t.disposition_curation.where("label_raw = '_UNK'").unionByName(spark.createDataFrame(
        [(source, label, "x", "transport", True, True, False, None) for source, label in labels],
        "source_type string, label_raw string, slug string, category string, is_transport_expected boolean, "
        "is_patient_encounter boolean, is_canceled boolean, notes string")) for labels in (
            [("unit", "Stood by")], [("transport", "taken-to er"), ("transport", "Taken to ER"), ("unit", "Stood by")]))
    mart.promote(spark, root, staged, t.pcr_vitals.limit(0), t.pcr_procedures.limit(0), old, t.vital_type_catalog)
    before = snapshots.read_published(spark, root)
    assert rows(corrections.apply_curation(spark, root, new)) == sorted([
        ("1", "transport", None, "Taken to ER"), ("3", "transport", "taken to er!", "Taken to ER"),
        ("3", "unit", "stood_by", "Stood by")], key=str)
    after = snapshots.read_published(spark, root)
    keys = ["source_type", "label_raw", "disposition_key"]
    assert set(rows(before["dim_disposition"], *keys)) < set(rows(after["dim_disposition"], *keys))
    assert rows(after["dim_disposition"].where("label_raw = 'taken-to er'"), "category") == [("transport",)]
    others = [c for c in after["fact_incident"].columns if not c.endswith("disp_key")]
    assert rows(after["fact_incident"], *others) == rows(before["fact_incident"], *others)
    assert corrections.apply_curation(spark, root, new).count() == 0


@pytest.mark.parametrize("folder, changes", [("sf0.001", {"removed"}), ("odd", {"removed", "restored"})])
def test_withdrawn_exports_leave_no_trace_in_the_facts(spark, data_root, folder, changes):
    t, root, other = Tables(spark, f"{data_root}/{folder}"), *(new_work_dir(spark, "mart") for _ in range(2))
    staged = (t.pcr_incidents, t.pcr_vitals, t.pcr_procedures)
    mart.promote(spark, root, *staged, t.disposition_curation, t.vital_type_catalog)
    found = rows(corrections.withdraw_exports(spark, root, *staged, SINCE, UNTIL))
    assert {r[0] for r in found} == set(mart.FACT_KEYS) and {r[4] for r in found} == changes

    remaining = [corrections.without_withdrawn(spark, root, df) for df in staged]
    assert all(r.count() < df.count() for r, df in zip(remaining, staged))
    mart.promote(spark, other, *remaining, t.disposition_curation, t.vital_type_catalog)
    corrected, fresh = (snapshots.read_published(spark, r) for r in (root, other))
    for name in mart.FACT_KEYS:
        # Keys of the two marts differ where members were first seen in the withdrawn exports.
        columns = [c for c in fresh[name].columns if c == "vital_type_key" or not c.endswith("_key")]
        assert rows(corrected[name], *columns) == rows(fresh[name], *columns), name
    log = {r["table_name"]: r for r in mart.load_log(spark, root).where("load_id = 2").collect()}
    assert all(log[name]["n_after"] == corrected[name].count() for name in mart.FACT_KEYS)
    assert corrections.withdraw_exports(spark, root, *staged, SINCE, UNTIL).count() == 0


def test_one_bad_record_keeps_its_file_out(spark):
    def line(pcr="7", time="2025-01-01 10:00:00", attempts="1", more=""):
        return f'{pcr},{time},,"IV, left","0042",,{attempts},yes,,,,,,,c1,medic{more}'

    files = {
        "procedures_site1_20250101.csv": ["columns,are,not,read", line(), line(), line(pcr="")],
        "procedures_site1_20250102.csv": ["", line(), line(attempts="many"), line(more=",1")],
        "procedures_site1_20250103.csv": ["only a header"],
        "procedures_site1_20250104.csv": ["", line(time='""')],
        "incident_list_site1_20250101.csv": ["", "," * 35],
        "vitals_site1_20250101.csv": ["", "Total: 0"],
        "unheard_of.csv": ["", "1"]}
    records = [(k, name, n, text) for name, lines in files.items() for k, (n, text) in enumerate(enumerate(lines))]
    root = new_work_dir(spark, "strict")
    log = load_exports_strict(spark.createDataFrame(
        records, "line_id bigint, export_file string, line_no int, line_text string"), root)
    assert {r[0]: tuple(r)[1:] for r in log.collect()} == {
        "procedures_site1_20250101.csv": ("procedures", True, 3, None, None),
        "procedures_site1_20250102.csv": ("procedures", False, 0, 2, "bad_value"),
        "procedures_site1_20250103.csv": ("procedures", True, 0, None, None),
        "procedures_site1_20250104.csv": ("procedures", False, 0, 1, "bad_value"),
        "incident_list_site1_20250101.csv": ("incident_list", False, 0, 1, "missing_pcr"),
        "vitals_site1_20250101.csv": ("vitals", False, 0, 1, "field_count"),
        "unheard_of.csv": (None, False, 0, None, None)}
    staged = folders.read_loaded(spark, root, folders.staging_table("procedures"))
    assert rows(staged, "pcr_number", "procedure_description", "procedure_code", "attempts", "performer_role") == [
        ("7", "IV, left", "0042", 1, "medic")] * 2 + [(None, "IV, left", "0042", 1, "medic")]
    assert folders.read_loaded(spark, root, folders.staging_table("incident_list")).count() == 0


def test_flat_table_sums_up_each_report(spark, data_root):
    staged = incidents(spark, [("1", " p1 ", "H1", "a|b, a"), ("2", None, "h1", None), ("2", None, "h1", None)],
                       "pcr_number string, unit_code string, destination_code string, crew_member_id_list string")
    places = spark.createDataFrame([("H1", "Hospital"), ("_UNK", "UNKNOWN")], "destination_code string, destination_name string")
    vitals = spark.createDataFrame(
        [("1", "pain_score", dt.datetime(2025, 1, 1, h), v) for h, v in ((3, 2), (1, 9), (2, 10))]
        + [("1", "spo2", dt.datetime(2025, 1, 1, 0), 91), ("9", "spo2", dt.datetime(2025, 1, 1, 0), 50)],
        "pcr_number string, vital_type_code string, vital_taken_time timestamp_ntz, value_numeric int")
    procedures = spark.createDataFrame([("1", True), ("1", False), ("1", None)], "pcr_number string, successful boolean")
    curation = Tables(spark, f"{data_root}/sf0.001").disposition_curation
    found = flat.analysis_table(staged, places, curation, vitals, procedures)
    assert rows(found.drop("psap_call_time", "response_s", "transport_s")) == [
        ("1", "P1", "ALS", "Hospital", "other", 2, 4, 9, 2, 91, None, None, 3, 1),
        ("2", None, "UNKNOWN", "UNKNOWN", "other", 0, 0, None, None, None, None, None, 0, 0)]
