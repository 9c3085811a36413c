"""Slices, change tables, roll-ups and subtotals of the mart, and raw exports streamed into it."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import snapshots
from starmart.operators.merge import ACTION
from starmart.plans import mart, rollup
from starmart.plans.providers import BRIDGE, merge_provider_links
from starmart.session import new_work_dir
from starmart.sources.tables import Tables
from starmart.streaming import exports


def rows(df, *cols):
    return sorted(map(tuple, df.select(*cols or df.columns).collect()), key=str)


def day(first, last):
    return f"exported_at >= TIMESTAMP_NTZ'{first} 00:00:00' AND exported_at < TIMESTAMP_NTZ'{last} 00:00:00'"


@pytest.fixture(scope="module")
def loaded(spark, data_root):
    """A mart loaded up to a day, then with one week of exports; the roll-up is refreshed each time."""
    t, root = Tables(spark, f"{data_root}/sf0.001"), new_work_dir(spark, "mart")
    for part in (day("2000-01-01", "2025-10-01"), day("2025-10-01", "2025-10-08")):
        mart.promote(spark, root, *[df.where(part) for df in (t.pcr_incidents, t.pcr_vitals, t.pcr_procedures)],
                     t.disposition_curation, t.vital_type_catalog)
        refreshed = rollup.refresh_rollup(spark, root)
    return root, refreshed


def test_a_week_leaves_the_files_of_other_months_alone(spark, loaded):
    before, after = (snapshots.published_tables(spark, loaded[0], v) for v in (1, 2))
    for name in mart.FACT_KEYS:
        changed = {s for s, path in after[name].slices.items() if before[name].slices.get(s) != path}
        assert changed and len(changed) <= len(after[name].slices) / 2, name


def test_previous_mart_and_changes_give_the_new_mart(spark, loaded):
    root, _ = loaded
    before, after = (snapshots.read_published(spark, root, v) for v in (1, 2))
    for name in [*mart.DIMENSION_KEYS, *mart.FACT_KEYS]:
        changes = mart.table_changes(spark, root, name)
        old, new = (changes.where(F.col(side).isNotNull()).select(f"{side}.*") for side in ("old", "new"))
        assert rows(before[name].exceptAll(old).unionByName(new)) == rows(after[name]), name
        first = mart.table_changes(spark, root, name, 1)
        assert rows(first.select("new.*")) == rows(before[name]) and first.where("old IS NOT NULL").count() == 0
    log = {r["table_name"]: r["n_inserted"] + r["n_updated"]
           for r in mart.load_log(spark, root).where("load_id = 2").collect()}
    found = {r["table_name"]: r["count"] for r in mart.fact_changes(spark, root).groupBy("table_name").count().collect()}
    assert found == {name: log[name] for name in found} and found["fact_vital"] > 0
    assert mart.fact_changes(spark, root).where(
        f"change = 'updated' AND NOT new_last_modified > old_last_modified").count() == 0


def test_refreshed_rollup_equals_a_full_one(spark, loaded):
    root, refreshed = loaded
    tables = snapshots.read_published(spark, root)
    full = rollup.response_rollup(tables["fact_incident"], tables["dim_unit"])
    assert rows(refreshed.where("n_reports > 0"), *full.columns) == rows(full)
    assert refreshed.where("n_reports <> n_reports_before").count() > 0


@pytest.mark.parametrize("attributes", [("month", "outcome"), ("destination", "service_level", "outcome")])
def test_each_subtotal_equals_its_own_report(spark, data_root, attributes):
    tables = f"{data_root}/odd"
    found = jobs.incident_report_subtotals(spark, tables, attributes).cache()
    finest = found.where(F.col("level") == ",".join(attributes))
    for n in range(len(attributes) + 1):
        for some in itertools.combinations(attributes, n):
            own = rows(jobs.incident_report_subtotals(spark, tables, some).where(F.col("level") == ",".join(some)),
                       *some, "n_reports", "n_responses", "p90_response_s")
            assert rows(found.where(F.col("level") == ",".join(some)), *some, "n_reports", "n_responses",
                        "p90_response_s") == own
            counted = finest.groupBy(*some).agg(F.sum("n_reports").alias("n"))
            assert rows(counted, *some, "n") == [r[:-2] for r in own]


def test_revised_crew_replaces_all_links(spark):
    """Made-up reports: b is dropped and comes back, an empty list removes all, an older version changes nothing."""
    t = [dt.datetime(2025, 1, d) for d in range(1, 8)]
    ddl = "pcr_number string, exported_at timestamp_ntz, last_modified timestamp_ntz, crew_member_id_list string"
    first = spark.createDataFrame([("1", t[0], t[0], "a|b"), ("1", t[1], t[1], " a ,c|a"), ("2", t[0], t[3], "a"),
                                   ("2", t[1], t[2], "z"), ("3", t[0], None, "a|b"), (None, t[0], t[0], "q")], ddl)
    second = spark.createDataFrame([("1", t[2], t[2], "b"), ("2", t[2], t[4], " | "), ("3", t[2], t[4], "c")], ddl)
    root = new_work_dir(spark, "providers")
    merged = merge_provider_links(spark, root, first)
    keys = dict(rows(merged, "provider_id", "provider_key"))
    assert rows(merged, "pcr_number", "provider_id", "is_linked", "crew_position") == [
        ("1", "a", True, 1), ("1", "b", False, None), ("1", "c", True, 2), ("2", "a", True, 1), ("3", "a", True, 1),
        ("3", "b", True, 2)]
    merged = merge_provider_links(spark, root, second)
    assert keys.items() <= dict(rows(merged, "provider_id", "provider_key")).items()
    assert rows(snapshots.read_latest(spark, f"{root}/{BRIDGE}")) == sorted(
        [("1", keys["b"], 1), ("3", keys["a"], 1), ("3", keys["b"], 2)], key=str)
    again = merge_provider_links(spark, root, second)
    assert rows(again.where("is_linked")) == rows(merged.where("is_linked"))


@pytest.fixture(scope="module")
def arrivals(spark, data_root):
    """Export records of some days in two arrivals."""
    t = Tables(spark, f"{data_root}/sf0.001")
    when = exports.export_day()
    return t, [t.export_lines.where(when.between(*map(F.lit, map(dt.datetime.fromisoformat, part))))
               for part in (("2025-11-01", "2025-11-05"), ("2025-11-06", "2025-11-12"))]


def stream(spark, arrivals, stop_at=(), monkeypatch=None):
    """Stream both arrivals into a new mart; writes numbered in ``stop_at`` fail and the stream is started again."""
    t, parts = arrivals
    work, turn, write = new_work_dir(spark, "stream"), itertools.count(1), snapshots.write_once

    def breaking(df, root, version):
        if next(turn) in stop_at:
            raise RuntimeError("stopped by the test")
        return write(df, root, version)

    if monkeypatch:
        monkeypatch.setattr(snapshots, "write_once", breaking)
    for k, part in enumerate(parts):
        part.write.parquet(f"{work}/landing/{k}")
        for _ in range(2):
            try:
                found = exports.stream_exports(spark, f"{work}/landing", f"{work}/tables", f"{work}/checkpoint",
                                               t.disposition_curation, t.vital_type_catalog)
                break
            except Exception as stopped:
                assert "stopped by the test" in str(stopped)
    landed = [spark.read.parquet(*snapshots.complete_snapshots(spark, f"{work}/tables/{name}").values()).count()
              for name in (exports.LANDING, exports.QUARANTINE, *map(exports.staging_table, exports.KIND_LAYOUTS))]
    return rows(found), landed


def test_stopped_stream_loses_and_doubles_nothing(spark, arrivals, monkeypatch):
    # Seven writes a micro-batch: landing, three staging tables, quarantine, log, manifest.
    whole = stream(spark, arrivals)
    assert whole[0] and whole[1][0] == sum(part.count() for part in arrivals[1])
    assert stream(spark, arrivals, (3, 15), monkeypatch) == whole
