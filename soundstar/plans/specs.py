"""Column specifications of the two staging tables and the star schema.

Each spec lists the columns in table order with their Spark type, whether
NULL is allowed and the character limit of text columns.  The specs drive
table creation, the checks that run before a write, the constraint report and
the write layout (grouping and sort keys).
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    nullable: bool = True
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    layout_key: str | None = None
    sort_key: str | None = None
    generated_key: str | None = None
    natural_key: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl_columns(self) -> str:
        """Columns as declared: with NOT NULL rules and text limits."""
        return ", ".join(f"`{c.name}` {f'varchar({c.max_length})' if c.max_length else c.type}"
                         f"{'' if c.nullable else ' NOT NULL'}" for c in self.columns)

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _cols(*specs: tuple) -> tuple[Column, ...]:
    return tuple(Column(*s) for s in specs)


STAGING_EVENTS = TableSpec(
    "staging_events",
    _cols(
        ("artist", "string"),
        ("auth", "string"),
        ("firstName", "string"),
        ("gender", "string"),
        ("itemInSession", "string"),
        ("lastName", "string"),
        ("length", "string"),
        ("level", "string"),
        ("location", "string"),
        ("method", "string"),
        ("page", "string"),
        ("registration", "string"),
        ("sessionId", "bigint", False),
        ("song", "string"),
        ("status", "int"),
        ("ts", "bigint", False),
        ("userAgent", "string"),
        ("userId", "int"),
        ("staging_events_id", "bigint", False),
    ),
    layout_key="sessionId",
    sort_key="sessionId",
    generated_key="staging_events_id",
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    _cols(
        ("num_songs", "int"),
        ("artist_id", "string", False),
        ("artist_latitude", "string"),
        ("artist_longitude", "string"),
        ("artist_location", "string"),
        ("artist_name", "string"),
        ("song_id", "string", False),
        ("title", "string"),
        ("duration", "decimal(9,0)"),
        ("year", "int"),
    ),
    layout_key="artist_id",
    sort_key="artist_id",
)

SONGPLAYS = TableSpec(
    "songplays",
    _cols(
        ("songplay_id", "int", False),
        ("start_time", "timestamp_ntz", False),
        ("user_id", "string", False, 100),
        ("level", "string", False, 100),
        ("song_id", "string", False, 100),
        ("artist_id", "string", False, 100),
        ("session_id", "string", False, 100),
        ("location", "string", True, 100),
        ("user_agent", "string", True, 500),
    ),
    layout_key="user_id",
    sort_key="songplay_id",
    generated_key="songplay_id",
    natural_key=("songplay_id",),
)

USERS = TableSpec(
    "users",
    _cols(
        ("user_id", "string", False, 100),
        ("first_name", "string", True, 100),
        ("last_name", "string", True, 100),
        ("gender", "string", True, 30),
        ("level", "string", True, 100),
    ),
    sort_key="user_id",
    natural_key=("user_id",),
)

SONGS = TableSpec(
    "songs",
    _cols(
        ("song_id", "string", False, 100),
        ("title", "string", False, 500),
        ("artist_id", "string", False, 100),
        ("year", "int", False),
        ("duration", "decimal(9,0)", False),
    ),
    sort_key="song_id",
    natural_key=("song_id",),
)

ARTISTS = TableSpec(
    "artists",
    _cols(
        ("artist_id", "string", False, 100),
        ("name", "string", True, 500),
        ("location", "string", True, 500),
        ("latitude", "decimal(9,0)"),
        ("longitude", "decimal(9,0)"),
    ),
    sort_key="artist_id",
    natural_key=("artist_id",),
)

TIME = TableSpec(
    "time",
    _cols(
        ("start_time", "timestamp_ntz", False),
        ("hour", "smallint"),
        ("day", "smallint"),
        ("week", "smallint"),
        ("month", "smallint"),
        ("year", "smallint"),
        ("weekday", "smallint"),
    ),
    sort_key="start_time",
    natural_key=("start_time",),
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
BY_NAME = {t.name: t for t in ALL_TABLES}
