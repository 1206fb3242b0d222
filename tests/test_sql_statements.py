"""Every job with a plain-SQL statement agrees with DuckDB on the odd and smallest tables.

The odd tables hold NULLs, repeated rows and repeated keys in every column.
"""

from __future__ import annotations

import datetime as dt
import inspect
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from ledgerlens.plans import jobs, sql_statements

PARAMS = {"as_of": "2025-01-01", "start": "2021-01-01", "end": "2024-12-31"}
SOURCES = ["vendor_master", "invoices", "invoice_feed", "approval_log", "approval_invoices"]
FOLDERS = ["odd", "sf0.001"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    normal = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(normal, key=lambda r: tuple((x is None, str(x)) for x in r))


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _run(spark, name, folder):
    fn = getattr(jobs, name)
    accepted = inspect.signature(fn).parameters
    kwargs = {k: v for k, v in PARAMS.items() if k in accepted}
    if "out_dir" in accepted:
        kwargs["out_dir"] = tempfile.mkdtemp(prefix=f"ledgerlens-{name}-")
    return fn(spark, folder, **kwargs)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sql_statements.available())
def test_job_matches_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    df = _run(spark, name, path)
    columns, expected = _duck(path, sql_statements.statement(name, **PARAMS))
    assert df.columns == list(columns)
    assert _sorted(df.collect()) == _sorted(expected)
