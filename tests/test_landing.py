"""Loaders over small landing folders written by the tests.

All records below are made up for the tests, including the deliberately
corrupted lines and bytes.
"""

from __future__ import annotations

import os

import pytest
from soundstar.plans.warehouse import Warehouse
from soundstar.sources import landing

PATHS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
         "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
         "userAgent", "userId"]


def _write(root, key, data: bytes):
    p = os.path.join(root, key)
    os.makedirs(os.path.dirname(p), exist_ok=True)
    with open(p, "wb") as fh:
        fh.write(data)


def _path_file(root):
    body = '{"jsonpaths": [' + ", ".join(f"\"$['{k}']\"" for k in PATHS) + "]}"
    _write(root, "log_json_path.json", body.encode())


GOOD = (b'{"artist": "Alpha", "auth": "Logged In", "page": "NextSong", "registration": 1540919166796.0,'
        b' "sessionId": 10, "ts": 1541106106796, "userId": "7", "length": 218.50, "status": 200}')


def test_log_load_keeps_number_text_and_types(spark, tmp_root):
    root = tmp_root + "/land"
    _path_file(root)
    _write(root, "log_data/2018/11/2018-11-01-events.json",
           GOOD + b"\r\n\n" + b'{"page": "Home", "sessionId": "11", "ts": "1541106106800", "userId": ""}\n')
    wh = Warehouse(spark, tmp_root + "/wh", db="land_ok")
    assert landing.load_log_files(spark, wh, root) == 2
    rows = {r["sessionId"]: r for r in wh.table("staging_events").collect()}
    assert rows[10]["registration"] == "1540919166796.0"
    assert rows[10]["length"] == "218.50"
    assert rows[10]["userId"] == 7 and rows[11]["userId"] is None
    assert rows[11]["ts"] == 1541106106800
    assert len({r["staging_events_id"] for r in rows.values()}) == 2


@pytest.mark.parametrize("bad", [
    b"\xff" + GOOD[1:],
    GOOD + GOOD,
    b'{"sessionId": 1, "userId": "abc", "ts": 1541106106796}',
    b'{"sessionId": 1}',
    GOOD[:40],
    b"{'ts':1541000000001,'sessionId':4}",
    GOOD.replace(b"Alpha", b"Al\tpha"),
])
def test_log_load_fails_without_rows(spark, tmp_root, bad):
    root = tmp_root + "/land"
    _path_file(root)
    _write(root, "log_data/2018/11/a.json", GOOD + b"\n" + bad + b"\n")
    wh = Warehouse(spark, tmp_root + "/wh", db=f"land_bad_{abs(hash(bad)) % 10**6}")
    with pytest.raises(ValueError, match="bad records"):
        landing.load_log_files(spark, wh, root)
    assert not wh.exists("staging_events") or wh.row_count("staging_events") == 0


def test_song_load_repairs_utf8_and_rounds(spark, tmp_root):
    root = tmp_root + "/land"
    _write(root, "song_data/A/B/C/TR1.json",
           b'{"num_songs": 1, "artist_id": "AR1", "artist_latitude": 35.10,\n "artist_name": "A",'
           b' "song_id": "SO1", "title": "x\xffy \xef\xbf\xbd", "duration": 218.5, "year": 2004}')
    _write(root, "song_data/A/B/D/TR2.json",
           b'{"artist_id": "AR2", "song_id": "SO2", "title": "\xf0\x9f\x98", "duration": -2.5}')
    wh = Warehouse(spark, tmp_root + "/wh", db="songs_ok")
    assert landing.load_song_files(spark, wh, root) == 2
    rows = {r["song_id"]: r for r in wh.table("staging_songs").collect()}
    assert rows["SO1"]["title"] == "x^y �"
    assert rows["SO1"]["artist_latitude"] == "35.10"
    assert int(rows["SO1"]["duration"]) == 219 and int(rows["SO2"]["duration"]) == -3
    assert rows["SO2"]["title"] == "^"


def test_song_without_id_fails(spark, tmp_root):
    root = tmp_root + "/land"
    _write(root, "song_data/A/TR1.json", b'{"artist_id": "AR1", "title": "t"}')
    wh = Warehouse(spark, tmp_root + "/wh", db="songs_bad")
    with pytest.raises(ValueError, match="missing_song_id"):
        landing.load_song_files(spark, wh, root)


def test_list_files_prefix_and_limit(spark, tmp_root):
    root = tmp_root + "/land"
    for key in ["song_data/A/B/1.json", "song_data_x/2.json", "song_data/A/3.json", "log_data/4.json"]:
        _write(root, key, b"{}")
    got = [r["path"] for r in landing.list_files(spark, root, "song_data", 10).collect()]
    assert got == ["song_data/A/3.json", "song_data/A/B/1.json", "song_data_x/2.json"]
    assert landing.list_files(spark, root, "song_data", 0).count() == 0
    with pytest.raises(ValueError):
        landing.list_files(spark, root, "song_data", -1)
    assert "content" not in landing.list_files(spark, root, "song_data", 1).columns


def test_list_files_shows_empty_and_hidden_objects_in_byte_order(spark, tmp_root):
    root = tmp_root + "/land"
    for key in ["d/b/1.json", "d/b.json", "d/_hidden.json", "d/.dot/x y.json"]:
        _write(root, key, b"{}")
    _write(root, "d/empty.json", b"")
    got = [tuple(r) for r in landing.list_files(spark, root, "d/", 10).select("path", "size").collect()]
    assert got == [("d/.dot/x y.json", 2), ("d/_hidden.json", 2), ("d/b.json", 2), ("d/b/1.json", 2), ("d/empty.json", 0)]
    assert landing.list_files(spark, tmp_root + "/nowhere", "d/", 10).count() == 0


def test_loads_read_every_object_whatever_its_name(spark, tmp_root):
    root = tmp_root + "/land"
    _path_file(root)
    keys = ["log_data/_part/a.json", "log_data/.a.json", "log_data/2018/11/_x/y z.json", "log_data/b=1/c.json", "log_data.json"]
    for key in keys:
        _write(root, key, GOOD + b"\n")
    _write(root, "log_data/_SUCCESS", b"")
    _write(root, "_songs/.x/1.json", b'{"artist_id": "AR1", "song_id": "SO1"}')
    wh = Warehouse(spark, tmp_root + "/wh", db="any_name")
    assert landing.load_log_files(spark, wh, root, "log_data/") == 4
    assert landing.load_log_files(spark, wh, root, "log_data") == 5
    assert landing.load_log_files(spark, wh, root, "log_data/2018/11/_") == 1
    assert landing.load_log_files(spark, wh, root, "nowhere/") == 0
    assert landing.load_song_files(spark, wh, root, "_so") == 1
