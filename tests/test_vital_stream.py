"""Vital signs that arrive file by file."""

from datetime import datetime

from starmart.operators import snapshots
from starmart.sources.schemas import VITALS_STAGE_DDL
from starmart.streaming import promotion

MAY, JUNE = datetime(2025, 5, 31, 12), datetime(2025, 6, 1, 12)


def test_an_arrival_changes_only_its_months_and_older_values(spark, tmp_path):
    types = spark.createDataFrame([("heart_rate", 1), ("spo2", 2)], "vital_type_code string, vital_type_key bigint")
    fields = "pcr_number string, vital_taken_time timestamp_ntz, last_modified timestamp_ntz, heart_rate int, spo2 int, exported_at timestamp_ntz"
    empty = spark.createDataFrame([], promotion.staged_schema(VITALS_STAGE_DDL))

    def arrive(n, rows):
        new = spark.createDataFrame(rows, fields)
        empty.unionByName(new, allowMissingColumns=True).write.parquet(f"{tmp_path}/landing/{n}")
        fact = promotion.promote_vital_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/state", f"{tmp_path}/checkpoint", types)
        return {(r.pcr_number, r.vital_type_key, r.vital_taken_time): int(r.value_numeric) for r in fact.collect()}

    first = arrive(1, [("a", MAY, MAY, 80, 97, MAY), ("a", JUNE, JUNE, 81, 98, JUNE)])
    assert first == {("a", 1, MAY): 80, ("a", 2, MAY): 97, ("a", 1, JUNE): 81, ("a", 2, JUNE): 98}
    # The same version again changes nothing; a newer one replaces what it holds and keeps the rest.
    second = arrive(2, [("a", JUNE, JUNE, 10, 11, JUNE), ("a", JUNE, datetime(2025, 6, 2), 82, None, JUNE),
                        ("b", JUNE, None, 60, None, JUNE)])
    assert second == first | {("a", 1, JUNE): 82, ("b", 1, JUNE): 60}
    written = snapshots.complete_snapshots(spark, f"{tmp_path}/state/fact_vital")
    assert set(snapshots.written_slices(spark, written[2])) == {"202506"}
