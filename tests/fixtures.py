"""A tiny made-up activity log and catalog whose star tables are known by hand."""

import json

SONGS = [
    {"song_id": "S1", "title": "Alpha", "artist_id": "A1", "artist_name": "Ann", "artist_location": "Oslo",
     "artist_latitude": 59.9, "artist_longitude": 10.7, "year": 2001, "duration": 200.5},
    {"song_id": "S1", "title": "Alpha", "artist_id": "A1", "artist_name": "Ann", "artist_location": "Oslo",
     "artist_latitude": 59.9, "artist_longitude": 10.7, "year": 2001, "duration": 200.5},
    {"song_id": "S2", "title": "Beta", "artist_id": "A2", "artist_name": "Bob", "artist_location": "",
     "artist_latitude": None, "artist_longitude": None, "year": 0, "duration": 180.0},
    {"song_id": "S3", "title": "Gamma", "artist_id": "A1", "artist_name": "Ann feat. Cy", "artist_location": "Oslo",
     "artist_latitude": 59.9, "artist_longitude": 10.7, "year": 2003, "duration": 99.25},
    {"song_id": None, "title": "Delta", "artist_id": "A3", "artist_name": "Dee", "artist_location": "",
     "artist_latitude": 1.5, "artist_longitude": 2.5, "year": 1999, "duration": 120.5},
]

_SHARED = {"auth": "Logged In", "firstName": "Sam", "lastName": "Lee", "gender": "X", "itemInSession": 0,
           "length": 1.5, "location": "Rome", "method": "PUT", "registration": "1540000000000",
           "sessionId": 7, "status": 200, "userAgent": "UA"}

_VARYING = [
    {"artist": "Ann", "song": "Alpha", "page": "NextSong", "ts": 1541106106796, "userId": "1", "level": "free"},
    {"artist": "Bob", "song": "Beta", "page": "NextSong", "ts": 1541106106999, "userId": "1", "level": "paid"},
    {"artist": "Ann", "song": "alpha", "page": "NextSong", "ts": 1541291400000, "userId": "2", "level": "free"},
    {"artist": None, "song": None, "page": "Home", "ts": 1546214400000, "userId": "3", "level": "free"},
    {"artist": "Ann", "song": "Alpha", "page": "NextSong", "ts": 1520735400000, "userId": None, "level": "free"},
    {"artist": "Ann feat. Cy", "song": "Gamma", "page": "NextSong", "ts": 1541106107000, "userId": "",
     "level": "free"},
    {"artist": "Dee", "song": "Delta", "page": "NextSong", "ts": 1541291400500, "userId": "2", "level": "free"},
]

EVENTS = [{**_SHARED, **v} for v in _VARYING]

PATHS = [(1, "artistName", "$['artist']")] + [
    (i + 2, c, f"$['{c}']") for i, c in enumerate(
        ["auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location", "method",
         "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId"])]


def log_lines(spark, events=EVENTS, file_path="log_data/2018/11/2018-11-01-events.json", extra=()):
    rows = [(file_path, i + 1, json.dumps(e)) for i, e in enumerate(events)]
    rows += [(file_path, len(rows) + i + 1, line) for i, line in enumerate(extra)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def song_files(spark, songs=SONGS, extra=()):
    rows = [(f"song_data/A/B/C/TR{i}.json", json.dumps(s)) for i, s in enumerate(songs)]
    rows += list(extra)
    return spark.createDataFrame(rows, "path string, body string")


def paths_df(spark):
    return spark.createDataFrame(PATHS, "position int, target_column string, json_path string")
