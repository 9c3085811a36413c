"""Hand-derived cases for vitals, dimensions, lookups, utilisation and raw export typing.

All rows here are made up for the tests.
"""

import datetime as dt
import hashlib
import os
from itertools import product

import pytest
from pyspark.sql import functions as F

from starmart.plans import busy, dimensions as dims, facts, mart
from starmart.sources import exports
from starmart.sources.schemas import INCIDENT_STAGE_DDL, LINEAGE_DDL, VITALS_STAGE_DDL, ddl_columns

T0 = dt.datetime(2025, 1, 1, 10, 0, 0)
CATALOG = "vital_type_code string, nemsis_element string, is_pain_score boolean, is_numeric boolean, scale_family string, display_name string, notes string"


def vitals_df(spark, rows):
    cols = ddl_columns(VITALS_STAGE_DDL) + ["export_file", "exported_at"]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, f"{' '.join(VITALS_STAGE_DDL.split())}, {LINEAGE_DDL}")


def vital_dim(spark):
    codes = ["sbp", "dbp", "map", "heart_rate", "spo2", "resp_rate", "etco2", "blood_glucose", "gcs_total",
             "temperature_f", "pain_score", "apgar_score", "revised_trauma_score", "gcs_eye", "gcs_verbal",
             "gcs_motor", "avpu", "pain_scale_type", "obtained_prior_care", "cardiac_rhythm", "ecg_type",
             "bp_method", "hr_method", "pulse_rhythm", "resp_effort", "gcs_qualifier_list",
             "temperature_method", "stroke_scale_result", "stroke_scale_type", "reperfusion_checklist",
             "stroke_scale_score"]
    cat = spark.createDataFrame([(c, f"eVitals.{i:02d}", c == "pain_score", True, "numeric", c, None)
                                 for i, c in enumerate(codes)], CATALOG)
    return dims.build_dim_vital_type(cat)


def test_full_row_gives_29_measurements(spark):
    row = {c: 70 for c in ["sbp", "dbp", "map", "heart_rate", "spo2", "resp_rate", "etco2", "blood_glucose",
                           "gcs_total", "temperature_f", "pain_score", "apgar_score", "revised_trauma_score"]}
    row.update({c: "A" for c in ["avpu", "pain_scale_type", "cardiac_rhythm", "ecg_type", "bp_method",
                                 "hr_method", "pulse_rhythm", "resp_effort", "gcs_qualifier_list",
                                 "temperature_method", "stroke_scale_result", "stroke_scale_type",
                                 "reperfusion_checklist"]})
    row.update(pcr_number="P1", vital_taken_time=T0, obtained_prior_care=" YES ", gcs_eye="4",
               gcs_verbal="5", gcs_motor="6", export_file="f", exported_at=T0)
    out = facts.fact_vital(facts.vital_measurements(vitals_df(spark, [row]), vital_dim(spark)))
    assert out.count() == 29


def test_vital_choice_rules(spark):
    t1 = T0 + dt.timedelta(hours=1)
    rows = [
        dict(pcr_number="P1", vital_taken_time=T0, last_modified=t1, heart_rate=99, export_file="a", exported_at=T0),
        dict(pcr_number="P1", vital_taken_time=T0, last_modified=t1, heart_rate=100, export_file="b", exported_at=T0),
        dict(pcr_number="P2", vital_taken_time=T0, last_modified=T0, sbp=120, export_file="a", exported_at=T0),
        dict(pcr_number="P2", vital_taken_time=T0, last_modified=t1, dbp=80, export_file="a", exported_at=T0),
        dict(pcr_number="P3", vital_taken_time=T0, avpu="   ", export_file="a", exported_at=T0),
        dict(pcr_number="P4", vital_taken_time=T0, pain_score=0, pain_scale_type="Numeric", export_file="a", exported_at=T0),
        dict(pcr_number=None, vital_taken_time=T0, sbp=1, export_file="a", exported_at=T0),
        dict(pcr_number="P5", vital_taken_time=None, sbp=1, export_file="a", exported_at=T0),
        dict(pcr_number="P6", vital_taken_time=T0, obtained_prior_care="Not Recorded", export_file="a", exported_at=T0),
    ]
    dim = vital_dim(spark)
    out = facts.fact_vital(facts.vital_measurements(vitals_df(spark, rows), dim))
    code = dim.select("vital_type_key", "vital_type_code")
    got = {(r["pcr_number"], r["vital_type_code"]): r for r in out.join(code, "vital_type_key").collect()}
    assert got[("P1", "heart_rate")]["value_text"] == "99"
    assert {k for k in got if k[0] == "P2"} == {("P2", "sbp"), ("P2", "dbp")}
    assert got[("P2", "sbp")]["last_modified"] == T0
    assert not any(k[0] in ("P3", "P5", "P6") for k in got)
    assert got[("P4", "pain_score")]["scale_name"] == "Numeric"
    assert got[("P4", "pain_scale_type")]["scale_name"] == "Numeric"
    assert got[("P4", "pain_score")]["value_text"] == "0"


def test_choice_from_wide_rows_equals_choice_among_measurements(spark):
    hours = [T0 + dt.timedelta(hours=h) for h in range(2)]
    rows = [dict(pcr_number="P1", vital_taken_time=T0, last_modified=modified, exported_at=exported, export_file="f",
                 heart_rate=rate, avpu=text, gcs_eye=text, gcs_qualifier_list=qualifier)
            for modified, exported, (rate, text, qualifier) in product(
                [None, *hours], [None, *hours], [(9, " ", None), (10, "4 ", "a"), (None, "4", None)])]
    dim = vital_dim(spark)
    for reports in (1, 9):
        vitals = vitals_df(spark, [r | {"pcr_number": f"P{i % reports}"} for i, r in enumerate(rows)])
        long = facts.vital_measurements(vitals, dim, ("exported_at",))
        for want, batch in ((facts.fact_vital(long), None), (facts.merge_vital_batches(long), "exported_at")):
            got = facts.vital_fact_rows(vitals, dim, batch).collect()
            assert got and sorted(map(str, got)) == sorted(map(str, want.collect()))


def test_new_measurements_are_gathered_by_slice_while_wide(spark):
    rows = [dict(pcr_number=f"P{i % 7}", vital_taken_time=T0 + dt.timedelta(days=i), exported_at=T0, export_file="f",
                 heart_rate=i, spo2=i) for i in range(90)]
    vitals, dim = vitals_df(spark, rows), vital_dim(spark)
    got = facts.vital_fact_rows(vitals, dim, together=mart.slice_shares(spark, "vital_taken_time"))
    placed = got.withColumn("place", F.spark_partition_id())
    places = placed.groupBy(mart.SLICE, "share").agg(F.countDistinct("place").alias("n")).collect()
    assert len({r[mart.SLICE] for r in places}) >= 3 and {r["n"] for r in places} == {1}
    want = facts.vital_fact_rows(vitals, dim)
    assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))


def incidents_df(spark, rows):
    cols = ddl_columns(INCIDENT_STAGE_DDL) + ["export_file", "exported_at"]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows],
                                 f"{' '.join(INCIDENT_STAGE_DDL.split())}, {LINEAGE_DDL}")


def test_destination_names_and_lookups(spark):
    e1, e2, e3 = T0, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    first = incidents_df(spark, [
        dict(pcr_number="1", destination_code="H1", destination_name="General", exported_at=e1, export_file="a"),
        dict(pcr_number="2", destination_code="H1", destination_name="Regional", exported_at=e1, export_file="a"),
        dict(pcr_number="3", destination_code="H1", destination_name=" ", exported_at=e1, export_file="a"),
        dict(pcr_number="4", destination_code="h1", unit_code=None, transport_disposition=" X ",
             exported_at=e1, export_file="a")])
    dim1 = dims.build_dim_destination(first)
    names = {r["destination_code"]: r["destination_name"] for r in dim1.collect()}
    assert names == {"_UNK": "UNKNOWN", "H1": "Regional"}
    blank = incidents_df(spark, [dict(pcr_number="5", destination_code="H1", destination_name=" ",
                                      exported_at=e2, export_file="b")])
    dim2 = dims.build_dim_destination(blank, dim1)
    assert {r["destination_code"]: r["destination_name"] for r in dim2.collect()}["H1"] == "Regional"
    general = incidents_df(spark, [dict(pcr_number="6", destination_code="H1", destination_name="General",
                                        exported_at=e3, export_file="c")])
    dim3 = dims.build_dim_destination(general, dim2)
    assert {r["destination_code"]: r["destination_name"] for r in dim3.collect()}["H1"] == "General"
    keys1 = {r["destination_code"]: r["destination_key"] for r in dim1.collect()}
    keys3 = {r["destination_code"]: r["destination_key"] for r in dim3.collect()}
    assert keys1 == keys3
    curation = spark.createDataFrame(
        [("transport", "_UNK", "unknown", "other", False, False, False, None)],
        "source_type string, label_raw string, slug string, category string, is_transport_expected boolean, "
        "is_patient_encounter boolean, is_canceled boolean, notes string")
    unit, disp = dims.build_dim_unit(first), dims.build_dim_disposition(first, curation)
    fact = {r["pcr_number"]: r for r in facts.fact_incident(first, unit, dim1, disp).collect()}
    unk_dest = keys1["_UNK"]
    unk_unit = [r["unit_key"] for r in unit.collect() if r["unit_code"] == "_UNK"][0]
    assert fact["4"]["destination_key"] == unk_dest
    assert fact["4"]["unit_key"] == unk_unit
    assert fact["4"]["transport_disp_key"] is None
    assert fact["1"]["destination_key"] == keys1["H1"]


def test_unit_keys_grow_in_first_appearance_order(spark):
    rows = [dict(pcr_number=str(i), unit_code=c, exported_at=T0 + dt.timedelta(days=d), export_file="f")
            for i, (c, d) in enumerate([("b2", 2), (" A1", 1), ("a1 ", 3), ("P9", 1), (" ", 4), (None, 0)])]
    dim = dims.build_dim_unit(incidents_df(spark, rows), keep_first_seen=True)
    got = {r["unit_code"]: (r["unit_key"], r["service_level"]) for r in dim.collect()}
    assert got["_UNK"][0] == 1
    assert got["A1"][0] < got["P9"][0] < got["B2"][0] < got[""][0]
    assert got["P9"][1] == "ALS" and got["A1"][1] == "BLS" and got[""][1] == "UNKNOWN"
    first_half = incidents_df(spark, [r for r in rows if r["exported_at"] <= T0 + dt.timedelta(days=1)])
    grown = dims.build_dim_unit(incidents_df(spark, rows), dims.build_dim_unit(first_half))
    assert {r["unit_code"]: r["unit_key"] for r in grown.collect()} == {k: v[0] for k, v in got.items()}


def test_scale_family_outside_domain_fails(spark):
    bad = spark.createDataFrame([("x", "e", False, True, "stars", "X", None)], CATALOG)
    with pytest.raises(Exception):
        dims.build_dim_vital_type(bad).collect()


def brute_force_busy(intervals):
    """Per (unit, day) busy seconds and per (hour) peak, by walking every second."""
    busy_s, peak = {}, {}
    for unit in {u for u, _, _ in intervals}:
        seconds = set()
        for u, s, e in intervals:
            if u == unit:
                t = s
                while t < e:
                    seconds.add(t)
                    t += dt.timedelta(seconds=1)
        for t in seconds:
            busy_s[(unit, t.date())] = busy_s.get((unit, t.date()), 0) + 1
    instants = sorted({t for _, s, e in intervals for t in (s, e)})
    for t in instants:
        n = len({u for u, s, e in intervals if s <= t < e})
        h = t.replace(minute=0, second=0)
        if any(s <= t < e for _, s, e in intervals):
            peak[h] = max(peak.get(h, 0), n)
    return busy_s, peak


def test_busy_time_and_peaks_against_brute_force(spark):
    base = dt.datetime(2025, 3, 1, 22, 0, 0)
    m = lambda x: base + dt.timedelta(minutes=x)
    iv = [("A1", m(0), m(90)), ("A1", m(30), m(60)), ("A1", m(200), m(210)), ("P2", m(50), m(51)),
          ("P2", m(51), m(120)), ("E3", m(119), m(125)), ("E3", m(-30), m(0))]
    rows = [dict(pcr_number=str(i), unit_code=u, unit_dispatch_time=s, unit_in_service_time=e,
                 exported_at=T0, export_file="f") for i, (u, s, e) in enumerate(iv)]
    rows.append(dict(pcr_number="x", unit_code="A1", unit_dispatch_time=m(5), unit_in_service_time=m(5),
                     exported_at=T0, export_file="f"))
    latest = incidents_df(spark, rows)
    exp_busy, exp_peak = brute_force_busy(iv)
    got_busy = {(r["unit"], r["day"]): r["busy_seconds"] for r in busy.unit_busy_time(latest).collect()}
    assert got_busy == exp_busy
    got_peak = {r["hour_start"]: r["peak_units"] for r in busy.peak_concurrent_units(latest).collect()}
    hours = {h for h in got_peak}
    assert all(got_peak[h] >= exp_peak.get(h, 0) for h in hours)
    assert {h: got_peak[h] for h in exp_peak} == exp_peak


def test_raw_export_typing_and_quarantine(spark):
    # Made-up export records: a reordered header with a byte-order mark, and dirty data lines.
    lines = [
        (1, "incident_list_site01_20250101.csv", 0, "﻿last_modified,pcr_number,incident_validity_score"),
        (2, "incident_list_site01_20250101.csv", 1, '01/02/2025 03:04:00 PM,"0001",  7 '),
        (3, "incident_list_site01_20250101.csv", 2, "2025-01-02 15:04:00,,7"),
        (4, "incident_list_site01_20250101.csv", 3, "2025-01-02 15:04:00,0002,98.6"),
        (5, "incident_list_site01_20250101.csv", 4, "TOTAL 3"),
        (6, "incident_list_site01_20250101.csv", 5, '01/02/2025 03:04,"",N/A'),
        (7, "incident_list_site01_20250101.csv", 6, '01/02/2025 15:04:05 PM,0003,'),
    ]
    el = spark.createDataFrame(lines, "line_id bigint, export_file string, line_no int, line_text string")
    ok = {r["line_id"]: r for r in exports.ingest_exports(el, "incident_list").collect()}
    assert set(ok) == {2}
    assert ok[2]["pcr_number"] == "0001" and ok[2]["incident_validity_score"] == 7
    assert ok[2]["last_modified"] == dt.datetime(2025, 1, 2, 15, 4)
    bad = {r["line_id"]: (r["reason"], r["column_name"], r["raw_value"])
           for r in exports.quarantine_rejects(el).collect()}
    assert bad == {3: ("missing_pcr", None, None), 4: ("bad_value", "incident_validity_score", "98.6"),
                   5: ("field_count", None, None), 6: ("bad_value", "incident_validity_score", "N/A"),
                   7: ("bad_value", "last_modified", "01/02/2025 15:04:05 PM")}
    head = exports.check_export_headers(el).collect()[0]
    assert head["has_bom"] and head["reordered"] and head["n_columns"] == 3
    assert "unit_code" in head["missing_columns"] and head["unexpected_columns"] == []


def test_response_compliance_and_providers(spark, tmp_path):
    from starmart import jobs
    source = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/pcr_incidents.parquet").schema
    day = dt.datetime(2025, 3, 1, 8)

    def row(pcr, unit, seconds, version, export, crew):
        values = dict.fromkeys(source.names)
        values |= {"pcr_number": pcr, "unit_code": unit, "psap_call_time": day, "unit_dispatch_time": day,
                   "dispatch_notified_time": day, "unit_enroute_time": day, "last_modified": version, "export_file": f"f{export}",
                   "unit_arrival_time": day + dt.timedelta(seconds=seconds), "crew_member_id_list": crew,
                   "exported_at": day + dt.timedelta(days=export)}
        return tuple(values[c] for c in source.names)
    rows = [row("1", "a12 ", 480, day, 2, "x|y"), row("1", "A12", 900, day, 3, "x, z"), row("2", "A12", 481, day, 1, None),
            row("3", "A12", -5, day, 1, ""), row("4", None, 10, None, 1, "y|")]
    spark.createDataFrame(rows, source).write.parquet(f"{tmp_path}/pcr_incidents.parquet")
    found = {(r.unit, r.n_responses, r.n_within_target, r.share)
             for r in jobs.unit_response_compliance(spark, str(tmp_path)).collect()}
    assert found == {("A12", 2, 1, 0.5), (None, 1, 1, 1.0)}
    members = jobs.provider_dimension(spark, str(tmp_path))
    assert sorted(r.provider_id for r in members.collect()) == ["x", "y", "z"]
    stored = spark.createDataFrame([(7, "y")], "provider_key bigint, provider_id string")
    keys = {r.provider_id: r.provider_key for r in jobs.provider_dimension(spark, str(tmp_path), stored).collect()}
    assert keys["y"] == 7 and len(set(keys.values())) == 3


def test_hash_secret_is_in_no_plan(spark):
    from starmart.plans.quality import hash_identifiers
    frame = spark.createDataFrame([("a", None)], "incident_number string, scene_postal_code string")
    out = hash_identifiers(frame, "made-up secret")  # invented for the test
    assert out.first()[0] == hashlib.sha256(b"made-up secreta").hexdigest() and out.first()[1] is None
    assert "made-up" not in out._jdf.queryExecution().toString()
