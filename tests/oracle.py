"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "starmart" / "plans" / "sql"
TABLES = ("pcr_incidents", "pcr_vitals", "pcr_procedures", "export_lines",
          "disposition_curation", "vital_type_catalog")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(spark_df, tables_dir: str, sql: str):
    """Return (n_spark, n_duck, first differences) for a multiset comparison of rows."""
    cols, duck = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    got = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=_key)
    exp = sorted((tuple(_norm(x) for x in r) for r in duck), key=_key)
    missing = [r for r in exp if r not in set(got)]
    extra = [r for r in got if r not in set(exp)]
    return len(got), len(exp), missing[:5], extra[:5]
