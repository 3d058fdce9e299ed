"""Loading raw JSON files from the landing area into the staging tables.

The landing area is a folder (any Hadoop URI) whose files are named by
object key, e.g. ``log_data/2018/11/2018-11-05-events-003.json`` or
``song_data/A/B/C/TR....json``.  This module provides:

* ``list_files``: the first objects under a key prefix with size and
  modification time;
* ``log_lines``: the numbered lines of log objects, raw bytes kept so invalid
  UTF-8 is detected per line;
* ``validate_log_lines``: the first rule each bad line breaks;
* ``load_log_files``: the log objects under a prefix mapped to the staging
  columns by the JSON path file, typed, keyed and appended, failing the whole
  load on any bad record;
* ``load_song_files``: one song object per file, invalid UTF-8 replaced by
  ``^``, typed and appended.

Staged rows are always parsed by Spark's own JSON file reader, which keeps a number's text
exactly as written when the target column is text.
"""

from __future__ import annotations

import codecs
import json
import sys
import uuid
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from soundstar.functions.checks import guarded
from soundstar.functions.text import ship_by_value
from soundstar.plans.specs import STAGING_EVENTS, STAGING_SONGS, TableSpec
from soundstar.sources.objects import list_objects, read_lines, read_objects

INT_TEXT = r"^-?[0-9]+$"
DIGITS = r"^[0-9]+$"


# -- listing ------------------------------------------------------------------

def relative(path: Column, root: str) -> Column:
    """Object key of a file: its path below ``root``."""
    # Readers report fully qualified URIs (file:/...); keep what follows the root.
    start = F.instr(path, root.rstrip("/") + "/")
    return F.when(start > 0, F.substr(path, start + len(root.rstrip("/")) + 1)).otherwise(path)


def objects_in_order(spark: SparkSession, root: str, prefix: str) -> Iterator[tuple[str, int, int]]:
    """(key, size, modification time in milliseconds) of every object whose key starts with ``prefix``.

    Keys come in byte order.  A folder is listed only when the walk reaches
    it, so a caller that stops early leaves the rest unread.
    """
    base = spark._jvm.org.apache.hadoop.fs.Path(root.rstrip("/") + "/")
    fs = base.getFileSystem(spark._jsc.hadoopConfiguration())

    def walk(folder: str, path) -> Iterator[tuple[str, int, int]]:
        entries = []
        for status in fs.listStatus(path):
            name = status.getPath().getName() + ("/" if status.isDirectory() else "")
            entries.append((folder + name, status))
        for key, status in sorted(entries, key=lambda entry: entry[0]):
            if key.endswith("/"):
                if key.startswith(prefix) or prefix.startswith(key):
                    yield from walk(key, status.getPath())
            elif key.startswith(prefix):
                yield key, status.getLen(), status.getModificationTime()

    if fs.exists(base):
        yield from walk("", base)


def list_files(spark: SparkSession, root: str, prefix: str, max_files: int) -> DataFrame:
    """Objects whose key starts with ``prefix``: path, size and modification time.

    Only the first ``max_files`` keys in byte order are returned; 0 returns
    no rows and a negative limit is an error.  The driver lists folders until
    it has enough keys and reads no contents.
    """
    if max_files < 0:
        raise ValueError("max_files must be 0 or more")
    found = list(islice(objects_in_order(spark, root, prefix), max_files))
    return (spark.createDataFrame(found, "path string, size bigint, modified bigint")
            .withColumn("modified", F.timestamp_millis("modified")))


# -- lines ------------------------------------------------------------------

def log_lines(spark: SparkSession, root: str, prefixes: tuple[str, ...]) -> DataFrame:
    """(path, line_no, line) for every line of the objects under ``prefixes``, whatever their names."""
    return read_lines(list_objects(spark, root, *prefixes), root)


def number_lines(raw: DataFrame, root: str) -> DataFrame:
    """Number text rows (``_file``, ``_split``, ``value``) within their files.

    ``_split`` is the start offset of the split each row was read from;
    rows of one split must come from one task in file order, as the text
    source reads them.
    """
    rows = raw.withColumn("_id", F.monotonically_increasing_id())
    splits = rows.groupBy("_file", "_split").agg(F.min("_id").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_file", "_split", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = rows.join(splits, ["_file", "_split"])
    line = F.col("value")
    stripped = F.when(line.endswith("\r"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(line)
    return numbered.select(relative(F.col("_file"), root).alias("path"),
                           (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int").alias("line_no"),
                           stripped.alias("line"))


def json_key(path: str) -> str:
    """Top-level key of a JSON path such as ``$['artist']`` or ``$.artist``."""
    p = path.strip()
    if p.startswith("$['") and p.endswith("']"):
        return p[3:-2]
    if p.startswith('$["') and p.endswith('"]'):
        return p[3:-2]
    if p.startswith("$."):
        return p[2:]
    raise ValueError(f"unsupported JSON path {path!r}")


def read_json_paths(spark: SparkSession, path: str) -> list[str]:
    """Keys, in order, of a JSON path file ``{"jsonpaths": [...]}`` (a small config file)."""
    text = spark.read.text(path, wholetext=True).first()[0]
    return [json_key(p) for p in json.loads(text)["jsonpaths"]]


STRICT_JSON = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad", "allowSingleQuotes": "false",
               "allowNonNumericNumbers": "false"}


def one_object(text: Column, keys: list[str]) -> Column:
    """The texts of an object's ``keys``; NULL unless ``text`` is exactly one JSON object, nothing before or after.

    The strict parse reads the first value only, so the text must also fill
    just one place of an array.
    """
    fields = T.StructType([T.StructField(k, T.StringType()) for k in (*dict.fromkeys(keys), "_bad")])
    parsed = F.from_json(text, fields, STRICT_JSON)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.when(parsed["_bad"].isNull() & alone, parsed)


def validate_log_lines(lines: DataFrame, keys: dict[str, str], strict: bool) -> DataFrame:
    """Add ``reason``: the first rule the line breaks, NULL for a good line.

    ``keys`` maps the staging columns ts, sessionId, userId and status to their
    JSON keys.  Blank lines get no reason and are flagged by ``blank``.  In
    ``strict`` mode (a load that fails on any bad record) user ids must be
    digits as delivered; otherwise outer spaces are allowed.
    """
    line = F.col("line")
    names = {name: keys[name] for name in ("ts", "sessionId", "userId", "status")}
    ts, sid, uid, status = (F.col("_object").getField(key) for key in names.values())
    uid_ok = uid.isNull() | (uid == "") | (uid if strict else F.trim(uid)).rlike(DIGITS)
    reason = (F.when(~F.is_valid_utf8(line), F.lit("invalid_utf8"))
              .when(F.col("_object").isNull(), F.lit("not_json"))
              .when(ts.isNull(), F.lit("missing_ts"))
              .when(~ts.rlike(INT_TEXT if strict else DIGITS)
                    | (~F.lit(strict) & (ts.try_cast("decimal(38,0)") < 10**12)), F.lit("bad_ts"))
              .when(sid.isNull() | ~sid.rlike(INT_TEXT), F.lit("missing_session"))
              .when(~uid_ok, F.lit("bad_user_id")))
    if strict:
        reason = reason.when(status.isNotNull() & (status != "") & ~status.rlike(INT_TEXT),
                             F.lit("bad_status"))
    blank = F.trim(F.make_valid_utf8(line)) == ""
    return (lines.withColumn("blank", blank).withColumn("_object", one_object(line, list(names.values())))
            .withColumn("reason", F.when(~blank, reason)).drop("_object"))


def _log_keys(json_keys: list[str], spec: TableSpec = STAGING_EVENTS) -> dict[str, str]:
    cols = [c.name for c in spec.columns if c.name != spec.generated_key]
    if len(json_keys) != len(cols):
        raise ValueError(f"path file lists {len(json_keys)} paths for {len(cols)} staging columns")
    return dict(zip(cols, json_keys))


def event_columns(mapping: dict[str, str], strict: bool) -> list[Column]:
    """Staging columns from JSON fields read as text: integers cast, empty text NULL.

    A value that doesn't fit its column stops a ``strict`` load and becomes
    NULL otherwise, so one bad value cannot stop a load that quarantines.
    """
    out = []
    for c in STAGING_EVENTS.columns:
        if c.name == STAGING_EVENTS.generated_key:
            continue
        v = F.col(f"`{mapping[c.name]}`")
        if c.type != "string":
            v = F.nullif(F.trim(v), F.lit(""))
            v = v.cast(c.type) if strict else v.try_cast(c.type)
        out.append(v.alias(c.name))
    return out


def _typed_events(raw: DataFrame, mapping: dict[str, str], strict: bool = True) -> DataFrame:
    return raw.select(*event_columns(mapping, strict))


def read_json_text(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Spark's JSON reader with every field as text, failing on any malformed record."""
    schema = T.StructType([T.StructField(k, T.StringType()) for k in dict.fromkeys(keys)])
    return spark.read.schema(schema).option("mode", "FAILFAST").option("lineSep", "\n").json(path)


def with_row_keys(df: DataFrame, key: str, start: int) -> DataFrame:
    """Distinct non-negative keys from ``start`` without a shuffle (gaps allowed)."""
    return df.withColumn(key, F.monotonically_increasing_id() + F.lit(start))


def stage_batch(wh, typed: DataFrame, batch: str, column: str = "batch_id", kind: str = "STRING") -> None:
    """Replace one batch's rows in staging_events, which is then partitioned by batch.

    A batch that is loaded again takes the place of its earlier rows.  The
    partition column ``column`` has type ``kind``.
    """
    wh.create(STAGING_EVENTS, partition_by=column, extra=f", {column} {kind}")
    staged = wh.table("staging_events")
    if column not in staged.columns:
        raise ValueError(f"staging_events isn't partitioned by {column}; these loads need a warehouse of their own")
    top = staged.where(F.col(column) != F.lit(batch).cast(kind)).agg(F.max("staging_events_id")).first()[0]
    rows = guarded(with_row_keys(typed, "staging_events_id", 0 if top is None else top + 1), STAGING_EVENTS)
    rows.createOrReplaceTempView("_staged_batch")
    literal = f"DATE '{batch}'" if kind == "DATE" else f"'{batch}'"
    names = ", ".join(f"`{c}`" for c in rows.columns)
    typed.sparkSession.sql(f"INSERT OVERWRITE {wh.qualified('staging_events')} PARTITION ({column} = {literal}) "
                           f"SELECT {names} FROM _staged_batch")


def write_checked(checked: DataFrame, column: str, scratch: str, what: str) -> None:
    """Write ``column`` as text lines, or fail with the first bad records that ``checked`` gives a reason for.

    The records are read once: the write itself counts the bad ones.
    """
    seen = Observation()
    bad = F.when(F.col("reason").isNotNull(), F.concat_ws(" ", "path", "reason"))
    watched = checked.observe(seen, F.count(bad).alias("bad"), F.min(bad).alias("first"), F.max(bad).alias("last"))
    watched.select(column).write.text(scratch)
    if seen.get["bad"]:
        named = "; ".join(sorted({seen.get["first"], seen.get["last"]}))
        raise ValueError(f"{what} load failed, {seen.get['bad']} bad records: {named}")


def typed_log(spark: SparkSession, wh, root: str, objects: DataFrame, json_paths: str = "log_json_path.json") -> DataFrame:
    """The lines of log ``objects`` as staging rows without keys; any bad record is an error.

    Every non-blank line must be one JSON object with valid UTF-8, integer
    ``ts`` and ``sessionId`` and integer-or-digit ``userId`` and ``status``.
    """
    keys = read_json_paths(spark, f"{root.rstrip('/')}/{json_paths}")
    mapping = _log_keys(keys)
    scratch = f"{wh.root}/_scratch/lines-{uuid.uuid4().hex[:12]}"
    write_checked(validate_log_lines(read_lines(objects, root), mapping, strict=True), "line", scratch, "staging_events")
    return _typed_events(read_json_text(spark, scratch, keys), mapping)


def load_log_files(spark: SparkSession, wh, root: str, prefix: str = "log_data/",
                   json_paths: str = "log_json_path.json") -> int:
    """Load the log objects under ``prefix`` into staging_events; return rows appended.

    A bad record (see ``typed_log``) fails the load before anything is
    appended.  Table statistics are refreshed afterwards.
    """
    return append_events(wh, typed_log(spark, wh, root, list_objects(spark, root, prefix), json_paths))


def append_events(wh, typed: DataFrame) -> int:
    """Key typed staging rows after the table's current maximum and append them."""
    wh.create(STAGING_EVENTS)
    now = wh.table("staging_events").agg(F.max("staging_events_id").alias("top"),
                                         F.count(F.lit(1)).alias("n")).first()
    top, before = now["top"], now["n"]
    wh.append(STAGING_EVENTS, with_row_keys(typed, "staging_events_id", 0 if top is None else top + 1))
    wh.analyze("staging_events")
    return wh.row_count("staging_events") - before


# -- songs ------------------------------------------------------------------

def _caret(err: UnicodeDecodeError):
    return "^", err.end


def repair_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each ill-formed subsequence (maximal subpart) by ``^``.

    Python's decoder reports one error per maximal subpart, as the Unicode
    standard recommends; a genuine U+FFFD in valid text is left as it is.
    """
    codecs.register_error("soundstar_caret", _caret)
    return data.decode("utf-8", errors="soundstar_caret")


def _repair_files(batches):
    for pdf in batches:
        # Line breaks can only be white space between JSON tokens, so one
        # object spread over several lines becomes one JSON Lines record.
        texts = [repair_utf8(content).replace("\r", " ").replace("\n", " ") for content in pdf["content"]]
        yield pdf[["path", "modified"]].assign(text=texts)


SONG_KEYS = [c.name for c in STAGING_SONGS.columns]


def song_objects(objects: DataFrame, root: str) -> DataFrame:
    """One row per song object: key, modification time and its repaired one-line JSON text."""
    ship_by_value(sys.modules[__name__])
    return read_objects(objects, root).mapInPandas(_repair_files, "path string, modified timestamp, text string")


def raw_songs(spark: SparkSession, wh, root: str, objects: DataFrame) -> DataFrame:
    """The song ``objects`` as text fields, with their key (``path``) and ``modified``; any bad object is an error."""
    scratch = f"{wh.root}/_scratch/songs-{uuid.uuid4().hex[:12]}"
    texts = song_objects(objects, root).withColumn("o", one_object(F.col("text"), SONG_KEYS))
    o = F.col("o")
    integer = {k: o[k].isNotNull() & ~o[k].rlike(INT_TEXT) for k in ("num_songs", "year")}
    checked = texts.withColumn(
        "reason", F.when(o.isNull(), "not_json").when(o["artist_id"].isNull(), "missing_artist_id")
        .when(o["song_id"].isNull(), "missing_song_id")
        .when(o["duration"].isNotNull() & o["duration"].try_cast("double").isNull(), "bad_duration")
        .when(integer["num_songs"], "bad_num_songs").when(integer["year"], "bad_year"))
    write_checked(checked.withColumn("value", with_source(F.struct("path", F.unix_micros("modified").alias("modified")), F.col("text"))),
                  "value", scratch, "staging_songs")
    raw = read_with_source(spark, scratch, "path string, modified bigint", SONG_KEYS)
    return raw.withColumn("modified", F.timestamp_micros("modified"))


def with_source(source: Column, text: Column) -> Column:
    """A JSON line that holds a record's text as it is, and where it comes from."""
    return F.concat(F.lit('{"source":'), F.to_json(source), F.lit(',"record":'), F.coalesce(text, F.lit("null")), F.lit("}"))


def read_with_source(spark: SparkSession, path: str, source: str, keys: list[str]) -> DataFrame:
    """The lines of ``with_source``: fields of the source, and the record's ``keys`` as text, numbers as written."""
    record = T.StructType([T.StructField(k, T.StringType()) for k in dict.fromkeys(keys)])
    schema = T.StructType([T.StructField("source", T.StructType.fromDDL(source)), T.StructField("record", record)])
    return spark.read.schema(schema).option("mode", "FAILFAST").option("lineSep", "\n").json(path).select("source.*", "record.*")


def typed_songs(raw: DataFrame) -> DataFrame:
    """Staging song columns: durations rounded half away from zero to whole seconds."""
    out = []
    for c in STAGING_SONGS.columns:
        v = F.col(c.name)
        if c.name == "duration":
            v = v.cast("decimal(38,18)").cast("decimal(9,0)")
        elif c.type != "string":
            v = v.cast(c.type)
        out.append(v.alias(c.name))
    return raw.select(*out)


def load_song_files(spark: SparkSession, wh, root: str, prefix: str = "song_data/") -> int:
    """Load one song object per file under ``prefix`` into staging_songs; return rows appended."""
    songs = typed_songs(raw_songs(spark, wh, root, list_objects(spark, root, prefix)))
    wh.create(STAGING_SONGS)
    before = wh.row_count("staging_songs")
    wh.append(STAGING_SONGS, songs)
    wh.analyze("staging_songs")
    return wh.row_count("staging_songs") - before
