"""Each job with a reference SQL file must return the same rows as DuckDB running it."""

import pytest

from oracle import SQL_DIR, compare
from starmart import jobs

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    n_got, n_exp, missing, extra = compare(df, sf001, (SQL_DIR / f"{name}.sql").read_text())
    assert (n_got, missing, extra) == (n_exp, [], []), name


@pytest.mark.parametrize("name", [n for n in NAMES if n.startswith(("qa_", "build_dim"))])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    df = getattr(jobs, name)(spark, odd)
    n_got, n_exp, missing, extra = compare(df, odd, (SQL_DIR / f"{name}.sql").read_text())
    assert (n_got, missing, extra) == (n_exp, [], []), name
