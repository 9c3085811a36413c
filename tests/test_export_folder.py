"""Loading export files from a folder: each file once, records split and judged as in typed ingestion."""

from starmart.session import new_work_dir
from starmart.sources import folders

# Made-up exports: a quoted line break, an empty record, a bad number and a file without report numbers.
PROCEDURES = ('pcr_number,procedure_time,procedure_code,attempts,patient_response\r\n'
              'R1,2025-01-02 03:04:05,100,1,"better,\nthen ""worse"""\r\n'
              '\r\n'
              'R2,2025-01-02 03:04:05,100,many,\r\n')
NO_REPORTS = "vital_taken_time,spo2\n2025-01-02 03:04:05,97\n"


def test_files_load_once(spark, tmp_path):
    folder, root = tmp_path / "exports", new_work_dir(spark, "tables")
    folder.mkdir()
    (folder / "procedures_site01_20250102.csv").write_bytes(PROCEDURES.encode())
    first = folders.load_export_folder(spark, str(folder), root)
    assert [tuple(r) for r in first.collect()] == [
        ("procedures_site01_20250102.csv", "procedures", False, 3, 1, 2)]

    (folder / "vitals_site01_20250102.csv").write_text(NO_REPORTS)
    for _ in range(2):
        log = folders.load_export_folder(spark, str(folder), root)
        assert sorted(tuple(r) for r in log.collect()) == [
            ("procedures_site01_20250102.csv", "procedures", False, 3, 1, 2),
            ("vitals_site01_20250102.csv", "vitals", True, 1, 0, 1)]
        staged = folders.read_loaded(spark, root, folders.staging_table("procedures"))
        assert [tuple(r) for r in staged.select("pcr_number", "attempts", "patient_response").collect()] == [
            ("R1", 1, 'better,\nthen "worse"')]
        rejected = folders.read_loaded(spark, root, folders.QUARANTINE)
        assert sorted(tuple(r) for r in rejected.select("line_no", "reason").collect()) == [
            (1, "refused_file"), (2, "field_count"), (3, "bad_value")]
        assert folders.read_loaded(spark, root, folders.LANDING).count() == 6
