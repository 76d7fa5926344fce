"""Shared test helpers: order-insensitive comparison and DuckDB views over the tables."""

import math

import duckdb

TABLES = ("play_log", "song_records", "log_lines", "song_files", "event_paths")


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(base):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def assert_same(df, con, sql):
    got = df.collect()
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    exp = res.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert bag(got) == bag(exp)
