"""The case timeline against a plain Python version, and the ranges of vital-sign alerts."""

from collections import defaultdict

from starmart import jobs
from starmart.streaming.promotion import VITAL_RANGES, out_of_range_vitals


def test_timeline_gaps(spark, data_root):
    events = jobs.report_timeline(spark, f"{data_root}/sf0.001").collect()
    reports = defaultdict(list)
    for e in events:
        reports[e["pcr_number"]].append(e)
    assert {e["source"] for e in events} == {"milestone", "vital", "procedure"}
    for rows in reports.values():
        call = [e["event_time"] for e in rows if e["event"] == "psap_call_time"]
        times = sorted({e["event_time"] for e in rows})
        before = dict(zip(times[1:], times))
        for e in rows:
            at = e["event_time"]
            previous = before.get(at)
            assert e["seconds_since_call"] == (int((at - call[0]).total_seconds()) if call else None)
            assert e["seconds_since_previous"] == (previous and int((at - previous).total_seconds()))


def test_bounds_are_in_range(spark):
    rows = spark.sql("""
        SELECT 'R' pcr_number, TIMESTAMP_NTZ'2025-01-01 00:00:00' vital_taken_time, * FROM VALUES
          (90, 89, 10), (89, 90, 30), (NULL, NULL, 29), (100, 200, 9) AS v(spo2, sbp, resp_rate)""")
    got = out_of_range_vitals(rows, VITAL_RANGES).select("vital_type_code", "value", "breach").collect()
    assert sorted(map(tuple, got)) == [("resp_rate", 9, "low"), ("resp_rate", 30, "high"),
                                       ("sbp", 89, "low"), ("spo2", 89, "low")]
