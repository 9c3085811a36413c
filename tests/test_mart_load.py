"""Loading the mart: merging into what is published, refused loads, and repeated loads."""

import pytest
from pyspark.sql import functions as F

from starmart.operators import snapshots
from starmart.plans import mart
from starmart.session import new_work_dir
from starmart.sources.tables import Tables

EARLY = "exported_at < TIMESTAMP_NTZ'2025-12-01 00:00:00'"


def rows(df, *cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


@pytest.fixture(scope="module")
def staged(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    return t, dict(curation=t.disposition_curation, catalog=t.vital_type_catalog)


def promote(spark, root, staged, which="true"):
    t, curated = staged
    return mart.promote(spark, root, t.pcr_incidents.where(which), t.pcr_vitals.where(which),
                        t.pcr_procedures.where(which), **curated)


def test_increment_keeps_keys_and_adds_up(spark, staged):
    root = new_work_dir(spark, "mart")
    promote(spark, root, staged, f"NOT {EARLY}")
    before = snapshots.read_published(spark, root)

    # Older exports come second: their members must get new keys above the stored ones.
    log = {r["table_name"]: r for r in promote(spark, root, staged, EARLY).collect()}
    after = snapshots.read_published(spark, root)
    for name, (key, natural) in mart.DIMENSION_KEYS.items():
        assert set(rows(before[name], key, *natural)) <= set(rows(after[name], key, *natural))
    for name, r in log.items():
        assert r["n_before"] == before[name].count() == r["n_updated"] + r["n_unchanged"]
        assert r["n_before"] + r["n_inserted"] == r["n_after"] == after[name].count()
    assert log["fact_incident"]["n_inserted"] > 0

    again = promote(spark, root, staged, EARLY)
    assert again.where("n_inserted + n_updated > 0").count() == 0
    assert mart.load_log(spark, root).count() == 3 * len(before)


def test_refused_load_leaves_the_mart_and_can_be_repeated(spark, staged, monkeypatch):
    root = new_work_dir(spark, "mart")
    promote(spark, root, staged)
    published = snapshots.published_tables(spark, root)
    broken = mart.validate

    monkeypatch.setattr(mart, "validate", lambda m: broken(m | {
        "dim_unit": m["dim_unit"].withColumn("service_level", F.lit("NONE"))}))
    with pytest.raises(mart.ConstraintViolation, match="domain:dim_unit.service_level"):
        promote(spark, root, staged)
    assert snapshots.published_tables(spark, root) == published

    monkeypatch.undo()
    assert promote(spark, root, staged).where("n_inserted + n_updated > 0").count() == 0
    assert len(snapshots.versions(spark, snapshots.manifest_root(root))) == 2


def test_edited_notes_survive(spark, staged):
    t, curated = staged
    stored = mart.build_dimensions(t.pcr_incidents, curated["catalog"], curated["curation"],
                                   t.pcr_procedures)
    stored = {name: df.withColumn("notes", F.lit("edited")) if "notes" in df.columns else df
              for name, df in stored.items()}
    grown = mart.grow_dimensions(stored, t.pcr_incidents, curated["catalog"], curated["curation"],
                                 t.pcr_procedures)
    for name in ("dim_unit", "dim_destination", "dim_disposition", "dim_vital_type"):
        assert [r[0] for r in grown[name].select("notes").distinct().collect()] == ["edited"], name


def test_constraints_count_violations(spark):
    from starmart.operators import checks

    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "b"), (None, None), (3, "c")], "k int, v string")
    parent = spark.createDataFrame([(1,), (None,)], "id int")
    rules = [checks.row_rule("not_null", df, checks.missing("k")),
             checks.row_rule("domain", df, checks.outside("v", ["a", "b"])),
             checks.unique("unique", df, ["k"]), checks.references("foreign_key", df, "k", parent, "id")]
    got = {r["constraint_name"]: (r["n_checked"], r["n_violations"]) for r in checks.summarize(rules).collect()}
    assert got == {"not_null": (5, 2), "domain": (5, 1), "unique": (5, 2), "foreign_key": (5, 1)}
    assert {c.name: c.violations.count() for c in rules} == {n: bad for n, (_, bad) in got.items()}
    empty = [checks.row_rule("a", df.limit(0), checks.missing("k")), checks.unique("b", df.limit(0), ["k"])]
    assert {tuple(r) for r in checks.summarize(empty).collect()} == {("a", 0, 0), ("b", 0, 0)}


def test_slices_are_written_unsorted_only_during_a_load(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with mart.unsorted_slices(spark, 5):
        assert spark.conf.get(name) == "5"
    assert spark.conf.get(name) == before
