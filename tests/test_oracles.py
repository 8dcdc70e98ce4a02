"""Each query with SQL stating its result, compared with that SQL run in DuckDB.

The comparison runs at sf0.01 and on the odd tables (nulls, repeated rows and keys,
dangling references).
"""

import datetime
import math
import os
from importlib import resources

import duckdb
import pytest

from cadence.plans import jobs
from cadence.sources.schemas import TABLE_NAMES

ORACLES = sorted(p.name[:-4] for p in resources.files("cadence.operators").iterdir() if p.name.endswith(".sql"))


def canonical(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return canonical(value.tolist())
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records):
    return sorted((tuple(canonical(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, name + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", ORACLES)
def test_query_matches_its_sql(spark, duck, sf_dir, name):
    sql = resources.files("cadence.operators").joinpath(f"{name}.sql").read_text()
    expected = duck.execute(sql)
    expected_columns = [d[0] for d in expected.description]
    expected_rows = rows_of(expected.fetchall())
    result = getattr(jobs, name)(spark, sf_dir)
    assert result.columns == expected_columns
    got = rows_of(result.collect())
    assert len(got) == len(expected_rows)
    assert got == expected_rows


# Reports built on the scorecard: the odd tables hold an active, in-scope component
# with two values for recognised metrics, which must stop them.
STOPPED_BY_CONFLICT = {"compliance_scorecard_report", "domain_compliance_summary", "rating_summary",
                       "scorecard_ratings"}


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    candidates = [os.path.join(data_dir, "odd"), os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")]
    folder = next((c for c in candidates if os.path.isdir(c)), None)
    if folder is None:
        pytest.skip("no odd tables beside the scale folders")
    return folder


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(odd_dir, name + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", ORACLES)
def test_query_matches_its_sql_on_odd_tables(spark, odd_duck, odd_dir, name):
    job = getattr(jobs, name)
    if name in STOPPED_BY_CONFLICT:
        with pytest.raises(Exception, match="conflicting values"):
            job(spark, odd_dir).collect()
        return
    sql = resources.files("cadence.operators").joinpath(f"{name}.sql").read_text()
    assert rows_of(job(spark, odd_dir).collect()) == rows_of(odd_duck.execute(sql).fetchall())
