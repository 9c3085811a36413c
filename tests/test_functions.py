"""Hand-derived cases for the cleansing, scoring and field-typing expressions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.fields import csv_fields, parse_timestamp, parse_typed
from starmart.functions.gcs import gcs_score, is_unparsed
from starmart.functions.text import (boolean_text, normalize_code, service_level, slugify,
                                     split_list)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_unit_codes_and_service_level(spark):
    raw = [" p500 ", "A103", "ems10", "EMS2", " ", "EMS1", "\tp1"]
    codes = one_col(spark, raw, normalize_code)
    assert codes == ["P500", "A103", "EMS10", "EMS2", "", "EMS1", "\tP1"]
    levels = one_col(spark, raw, lambda c: service_level(normalize_code(c)))
    assert levels == ["ALS", "BLS", "ALS", "UNKNOWN", "UNKNOWN", "ALS", "UNKNOWN"]


def test_slugs(spark):
    raw = ["Treat & Release", "(Standby - Fire)", "_UNK", "???", "No Contact with Patient"]
    assert one_col(spark, raw, slugify) == ["treat_release", "standby_fire", "unk", "",
                                           "no_contact_with_patient"]


def test_boolean_tokens(spark):
    raw = [" YES ", "0", "Not Recorded", None, "t", "N", "y", "false"]
    assert one_col(spark, raw, boolean_text) == ["true", "false", None, None, "true", "false",
                                                "true", "false"]


@pytest.mark.parametrize("component,text,score", [
    ("gcs_eye", "Opens spontaneously", 4),
    ("gcs_eye", "3 - To speech", 3),
    ("gcs_eye", "4 - under age 2", 2),
    ("gcs_eye", "9", 4),
    ("gcs_eye", "0", 1),
    ("gcs_eye", "Not Recorded", 1),
    ("gcs_eye", " ", 1),
    ("gcs_verbal", "Confused (2)", 4),
    ("gcs_verbal", "Disoriented", 5),
    ("gcs_verbal", "Incomprehensible sounds", 2),
    ("gcs_motor", "Obeys commands 6 ", 6),
    ("gcs_motor", "Flexion withdrawal", 4),
    ("gcs_motor", "Extension to pain", 1),
    ("gcs_motor", None, None),
])
def test_gcs_scores(spark, component, text, score):
    assert one_col(spark, [text], lambda c: gcs_score(c, component)) == [score]


def test_unparsed_gcs_can_stay_null(spark):
    assert one_col(spark, ["Not Recorded", "5"], lambda c: gcs_score(c, "gcs_eye", "null")) == [None, 4]
    assert one_col(spark, ["Not Recorded", "5", "none", None],
                   lambda c: is_unparsed(c, "gcs_eye")) == [True, False, False, False]


def test_split_lists(spark):
    out = one_col(spark, ["A| b ;c,,", None, " ", "x;x"], split_list)
    assert out == [["A", "b", "c"], None, [], ["x", "x"]]


def test_csv_fields(spark):
    lines = ['a,"b,c",,"",d,"x""y"', "", "a,", ' sp ,"q"']
    out = one_col(spark, lines, csv_fields)
    assert out == [["a", "b,c", None, "", "d", 'x"y'], [None], ["a", None], [" sp ", "q"]]


def test_timestamp_layouts(spark):
    raw = ["2025-10-03 02:54:50", "10/05/2025 02:03", "10/05/2025 12:26:19 PM",
           "10/05/2025 12:26:19 AM", "2025-02-30 01:00:00", "garbage", "2025-10-03T02:54:50"]
    out = one_col(spark, raw, parse_timestamp)
    assert out == [dt.datetime(2025, 10, 3, 2, 54, 50), dt.datetime(2025, 10, 5, 2, 3),
                   dt.datetime(2025, 10, 5, 12, 26, 19), dt.datetime(2025, 10, 5, 0, 26, 19),
                   None, None, None]


def test_numbers_with_spaces_and_rejects(spark):
    out = one_col(spark, [" 42 ", "98.6", "N/A", ""], lambda c: parse_typed(c, "int"))
    assert out == [42, None, None, None]
    out = one_col(spark, ["426.7", " 1 "], lambda c: parse_typed(c, "decimal(18,4)"))
    assert [float(x) for x in out] == [426.7, 1.0]


def test_csv_fields_with_empty_first_field(spark):
    assert one_col(spark, [",INC,a", ",", "", '"",x'], csv_fields) == [
        [None, "INC", "a"], [None, None], [None], ["", "x"]]


def test_csv_fields_with_very_long_quoted_fields(spark, tmp_path):
    # Made-up records, stored first so that Spark evaluates the expression in its tasks.
    texts = ["a," * 50_000, '""' * 50_000 + "b"]
    spark.createDataFrame([(i, f'x,"{t}",y') for i, t in enumerate(texts)], "i int, line string").write.parquet(f"{tmp_path}/lines")
    rows = spark.read.parquet(f"{tmp_path}/lines").orderBy("i").select(csv_fields(F.col("line"))).collect()
    assert [r[0] for r in rows] == [["x", t.replace('""', '"'), "y"] for t in texts]


def test_no_valid_export_record_is_lost(spark, sf001):
    from starmart import jobs
    lines = spark.read.parquet(f"{sf001}/export_lines.parquet").where("line_no > 0")
    rejected = jobs.quarantine_export_rejects(spark, sf001)
    accepted = sum(f(spark, sf001).count() for f in (
        jobs.ingest_incident_exports, jobs.ingest_vital_exports, jobs.ingest_procedure_exports))
    assert accepted + rejected.count() == lines.count()
    # Records that split into as many fields as their header has are never rejected for their count.
    assert rejected.where("reason = 'field_count'").join(lines, "line_id").where("line_text LIKE ',%'").count() == 0
