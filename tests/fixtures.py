"""Hand-made listening log and catalog rows used by several tests.

All names, ids and agents below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = ("artist string, auth string, firstName string, gender string, itemInSession bigint, "
              "lastName string, length double, level string, location string, method string, "
              "page string, registration double, sessionId bigint, song string, status bigint, "
              "ts bigint, userAgent string, userId string")

SONG_SCHEMA = ("num_songs bigint, artist_id string, artist_latitude double, artist_longitude double, "
               "artist_location string, artist_name string, song_id string, title string, "
               "duration double, year bigint")


def log_row(artist=None, song=None, page="NextSong", ts=0, userId="", firstName=None, lastName=None,
            gender=None, level="free", sessionId=1, location=None, userAgent=None, length=None,
            itemInSession=0, auth="Logged In", registration=None, status=200, method="PUT"):
    return (artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
            page, registration, sessionId, song, status, ts, userAgent, userId)


def song_row(artist_id, song_id, title, artist_name, duration=None, year=None, lat=None, lon=None,
             location=None, num_songs=1):
    return (num_songs, artist_id, lat, lon, location, artist_name, song_id, title, duration, year)


def golden_songs(spark: SparkSession) -> DataFrame:
    rows = [
        song_row("AR1", "SO1", "One", "Alpha", 218.93179, 2004, 35.14968, -90.04892, "Memphis"),
        song_row("AR1", "SO1", "One", "Alpha", 218.93179, 2004, 35.14968, -90.04892, "Memphis"),
        song_row("AR1", "SO2", "Two", "Alpha", 100.5, 0, 35.14968, -90.04892, "Memphis, TN"),
        song_row("AR2", "SO3", "Same", "Beta", 180.2, 1999),
        song_row("AR2", "SO4", "Same", "Beta", 181.7, 2001),
    ]
    return spark.createDataFrame(rows, SONG_SCHEMA)


def golden_log(spark: SparkSession) -> DataFrame:
    ada = dict(userId="7", firstName="Ada", lastName="Lee", gender="F", sessionId=10,
               location="Reno", userAgent="ua1")
    bo = dict(firstName="Bo", lastName="Kim", gender="M", userAgent="ua2")
    rows = [
        log_row("Alpha", "One", ts=1541106106796, level="free", **ada),
        log_row("Alpha", "One", ts=1541106106001, level="free", **ada),
        log_row("Beta", "Same", ts=1541106352796, level="paid", **ada),
        log_row("alpha", "One", ts=1546214400000, userId="8", level="free", sessionId=14, **bo),
        log_row("Alpha", "Two", page="Home", ts=1541200000000, userId="9", firstName="Cy",
                lastName="Roy", gender="M", sessionId=12),
        log_row("Gamma", "Three", ts=1609459200000, userId="", sessionId=13),
        log_row("Alpha", "Two", ts=1541289600500, userId="8", level="free", sessionId=11, **bo),
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)
