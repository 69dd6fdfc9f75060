"""Each reference SQL file, run in DuckDB over the same tables, against the Spark query."""

import os

import duckdb
import pytest

from normalize import same_rows
from quire.jobs import corpus, feed, household, plans, vault
from quire.sql import reference_sql

TABLES = ["vault_notes", "meal_log", "plan_requests", "feed_items", "caption_files", "lessons", "voice_profiles",
          "calendar_entries", "event_requests", "pay_scenarios", "audio_chunks", "forecast_payloads"]
SQL = reference_sql()


def job(name):
    for m in (vault, plans, corpus, feed, household):
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("name", sorted(SQL))
def test_reference_sql(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.01")
    cols, rows = duck(root, SQL[name])
    same_rows(job(name)(spark, root), cols, rows)
