"""Each query with reference SQL returns the same bag of rows as DuckDB running that SQL.

The SQL files state the results in a different formulation (joins, correlated
subqueries, window numbering) over the same tables, registered as DuckDB views.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pytest

from partledger import oracles
from partledger.plans import jobs, maintenance, members, view_changes

TABLES = ["status_log", "order_messages", "known_components", "known_parts", "known_users", "order_facts"]
SQL = oracles.all_sql()


def job(name):
    for module, attr in ((jobs, name), (maintenance, f"{name}_job"), (members, f"{name}_job"), (view_changes, f"{name}_job"), (maintenance, name)):
        if hasattr(module, attr):
            return getattr(module, attr)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def test_every_sql_file_names_a_query():
    for name in SQL:
        assert callable(job(name))


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, small_dir, data_root, name):
    folders = [small_dir]
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_root, "odd")):
        folders.append(os.path.join(data_root, "odd"))
    elif os.path.isdir(odd):
        folders.append(odd)
    for folder in folders:
        cols, expected = _duck(folder, SQL[name])
        got_df = job(name)(spark, folder)
        got = Counter(tuple(_norm(v) for v in r) for r in got_df.collect())
        assert got_df.columns == cols
        assert got == expected, (folder, list((expected - got).items())[:3], list((got - expected).items())[:3])
