import json

import pytest

from encore.plans import etl
from encore.plans.warehouse import Warehouse
from encore.sources import json_staging as js

from fixtures import EVENTS, PATHS, SONGS, log_lines, paths_df, song_files


def test_event_lines_staged_and_quarantined(spark):
    e = dict(EVENTS[0])
    quoted = json.dumps({**e, "sessionId": "123", "ts": "1541106106796"})
    float_reg = json.dumps({**e, "registration": 1540919166796.0})
    wrong_case = json.dumps({**{k: v for k, v in e.items() if k != "userId"}, "UserId": "9"})
    # Made-up log lines for the test, several deliberately corrupted.
    extra = [
        quoted, float_reg, wrong_case,
        '{"artist": "Ann", "auth": "Logged In"',             # truncated (made-up bad line)
        json.dumps(e) + " " + json.dumps(e),                    # two objects on one line
        json.dumps({**e, "itemInSession": "n/a"}),            # text in an integer column
        json.dumps({**e, "length": "long"}),                   # text in the length column
        "   ",                                                  # blank: ignored
    ]
    parsed = js.parse_event_lines(log_lines(spark, EVENTS, extra=extra), js.load_event_paths(paths_df(spark)))
    good = js.good_events(parsed)
    bad = sorted((r.line_no, r.reason) for r in js.bad_lines(parsed).collect())
    assert bad == [(11, "not_json"), (12, "not_json"), (13, "bad_type"), (14, "bad_type")]
    rows = good.collect()
    assert len(rows) == 10
    by_ts = [r for r in rows if r.sessionId == 123]
    assert len(by_ts) == 1 and by_ts[0].ts == 1541106106796
    assert any(r.registration == "1540919166796" for r in rows)
    assert sum(1 for r in rows if r.userId is None) == 2          # the NULL one and the 'UserId' one
    assert good.columns == js.STAGING_EVENTS.fieldNames()
    assert rows[0].status == "200"


def test_path_count_checked_before_any_job():
    with pytest.raises(ValueError):
        js.event_fields(PATHS[:-1])


def test_song_files(spark):
    # Made-up catalog files for the test, some deliberately corrupted.
    extra = [("song_data/X/empty.json", "  \n"),
             ("song_data/X/trunc.json", '{"song_id": "S9", "title": "x"'),
             ("song_data/X/quoted.json", json.dumps({**SONGS[0], "song_id": "S7", "year": "1999"})),
             ("song_data/X/unknown.json", json.dumps({**SONGS[0], "song_id": "S8", "duration": "unknown"})),
             ("song_data/X/multi.json", json.dumps({**SONGS[0], "song_id": "S6"}, indent=2)),
             ("song_data/X/nokeys.json", json.dumps({"song_id": "S5", "genre": "pop"}))]
    parsed = js.parse_song_files(song_files(spark, extra=extra))
    bad = sorted((r.path, r.reason) for r in js.bad_files(parsed).collect())
    assert bad == [("song_data/X/trunc.json", "not_json"), ("song_data/X/unknown.json", "bad_type")]
    good = {r.song_id: r for r in js.good_songs(parsed).collect() if r.song_id}
    assert good["S7"].year == 1999
    assert good["S6"].title == "Alpha"
    assert good["S5"].year is None and good["S5"].title is None
    assert js.good_songs(parsed).count() == 5 + 3


def test_restart_after_stop_matches_one_run(spark, tmp_root):
    lines, files = log_lines(spark), song_files(spark)
    clean = Warehouse(spark, f"{tmp_root}/clean")
    etl.reset_warehouse(clean)
    expected = sorted(tuple(r) for r in etl.run_etl(clean, lines, PATHS, files).collect())

    def stop_after(step):
        def hook(name):
            if name == step:
                raise etl.Stopped(step)
        return hook

    wh = Warehouse(spark, f"{tmp_root}/restarted")
    etl.reset_warehouse(wh)
    for step in ("staging_events_table", "staging_songs_table", "songplay_table", "song_table", "time_table"):
        with pytest.raises(etl.Stopped):
            etl.run_etl(wh, lines, PATHS, files, run_id="r1", progress=stop_after(step))
    got = sorted(tuple(r) for r in etl.run_etl(wh, lines, PATHS, files, run_id="r1").collect())
    assert got == expected
    ids = [r.songplayId for r in wh.table("songplay_table").collect()]
    assert len(ids) == len(set(ids))


def test_load_new_log_files_over_growing_sets(spark, tmp_root):
    day1 = log_lines(spark, EVENTS[:3], file_path="log_data/a.json")
    day2 = log_lines(spark, EVENTS[3:], file_path="log_data/b.json", extra=["{bad"])
    paths = PATHS
    once = Warehouse(spark, f"{tmp_root}/once")
    etl.load_new_log_files(once, day1.unionByName(day2), paths)
    grown = Warehouse(spark, f"{tmp_root}/grown")
    etl.load_new_log_files(grown, day1, paths)
    etl.load_new_log_files(grown, day1.unionByName(day2), paths)
    out = etl.load_new_log_files(grown, day1.unionByName(day2), paths)
    assert sorted(tuple(r) for r in out.collect()) == [("log_data/a.json", 3, 0), ("log_data/b.json", 4, 1)]
    a = sorted((tuple(r) for r in once.table("staging_events_table").collect()), key=repr)
    b = sorted((tuple(r) for r in grown.table("staging_events_table").collect()), key=repr)
    assert a == b and len(a) == 7


def test_raw_folders_nested(spark, tmp_root):
    import os
    from fixtures import SONGS
    logs = os.path.join(tmp_root, "log_data", "2018", "11")
    os.makedirs(logs)
    with open(os.path.join(logs, "2018-11-01-events.json"), "w") as f:
        f.write("\n".join(json.dumps(e) for e in EVENTS[:4]) + "\n")
    # Made-up log files; the last line is deliberately broken.
    with open(os.path.join(logs, "2018-11-02-events.json"), "w") as f:
        f.write("\n".join(json.dumps(e) for e in EVENTS[4:]) + "\n{broken\n")
    for i, song in enumerate(SONGS):
        folder = os.path.join(tmp_root, "song_data", "A", chr(ord("A") + i), "C")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"TR{i}.json"), "w") as f:
            f.write(json.dumps(song, indent=2))
    lines = js.read_log_files(spark, os.path.join(tmp_root, "log_data"))
    numbered = sorted((os.path.basename(r.file_path), r.line_no) for r in lines.where("line <> ''").collect())
    assert numbered[:2] == [("2018-11-01-events.json", 1), ("2018-11-01-events.json", 2)]
    wh = Warehouse(spark, os.path.join(tmp_root, "wh"))
    etl.reset_warehouse(wh)
    counts = {r.table_name: r.row_count for r in etl.run_etl_from_folders(
        wh, os.path.join(tmp_root, "log_data"), PATHS, os.path.join(tmp_root, "song_data")).collect()}
    assert counts["staging_events_table"] == 7 and counts["staging_songs_table"] == 5
    assert counts["songplay_table"] == 4
    bad = wh.table("event_quarantine").collect()
    assert [(os.path.basename(r.file_path), r.line_no, r.reason) for r in bad] == [
        ("2018-11-02-events.json", 4, "not_json")]


def test_key_drift(spark):
    rows = [("b", 1, '{"artist": "Ann", "UserId": 1}'), ("a", 1, '{"artist": null}'), ("a", 2, '{"artist": "Bob"}'),
            ("a", 3, '{"artist": "Bob"} {}'), ("a", 4, None), ("a", 5, "")]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    found = js.log_key_drift(lines, [(1, "artistName", "$['artist']"), (2, "userId", "$['userId']")]).collect()
    assert sorted(tuple(r) for r in found) == [
        ("UserId", "number", False, 1, "b"), ("artist", "null", True, 1, "a"), ("artist", "string", True, 2, "a"),
        ("userId", "missing", True, 3, "a")]


def parsers(df):
    """How often the plan of ``df`` parses its records."""
    return df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython [")


def test_parsing_holds_no_batches_in_python(spark):
    plan = js.parse_event_lines(log_lines(spark), PATHS)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
