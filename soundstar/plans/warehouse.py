"""Tables of the warehouse: create, drop, append, overwrite, layout, statistics.

A ``Warehouse`` is a catalog database whose tables live under one storage
root (any Hadoop URI).  Tables are Parquet; every write goes through the
column checks of ``soundstar.functions.checks`` so a NULL in a NOT NULL
column or an over-long text fails the write before it commits.

A reset or an overwrite gives a table a new folder under the root.  The rows
are written there first, then the table is switched to it in one step, so
readers see either the old or the new rows.  Every switch is recorded under
the root with the table's definition, so a later session that knows only the
root finds the tables as they were declared, with their current rows.

Tables that grow batch by batch are partitioned by ``batch_id``.  A batch is
written first and then added to the table in one step.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundstar.functions.checks import guarded
from soundstar.plans.specs import ALL_TABLES, TableSpec


def scratch_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    The shared folder is read from ``spark.checkpoint.dir``.  Only when it is
    unset and Spark runs in local mode is a local temporary folder chosen and
    recorded as the checkpoint directory, as tests do.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        import tempfile

        base = tempfile.mkdtemp(prefix="soundstar-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable checkpoints have a folder: the configured one, or a scratch one locally."""
    if spark.sparkContext.getCheckpointDir() is None:
        base = spark.conf.get("spark.checkpoint.dir", None) or scratch_root(spark, "checkpoints")
        spark.sparkContext.setCheckpointDir(base)


#: A switch of a table to a folder, or a batch added there (``definition`` is then NULL).
RECORDS_SCHEMA = "name string, folder string, switched bigint, definition string, batch_id string"
BATCH = "batch_id"


class Warehouse:
    """The staging and star tables under ``root``, registered as database ``db``."""

    def __init__(self, spark: SparkSession, root: str, db: str | None = None,
                 buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.db = db or "wh_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folders: dict[str, str] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.db}` LOCATION '{self.root}'")
        self._find_tables()

    # -- naming -----------------------------------------------------------
    def qualified(self, table: str) -> str:
        return f"`{self.db}`.`{table}`"

    def location(self, table: str) -> str:
        return f"{self.root}/{self.folders.get(table, table)}"

    def _find_tables(self) -> None:
        """Register the recorded tables that this session's catalog lacks, with their batches."""
        try:
            records = self.spark.read.schema(RECORDS_SCHEMA).json(f"{self.root}/table_folders")
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
            return
        now = records.where("definition IS NOT NULL").groupBy("name").agg(
            F.max_by(F.struct("folder", "definition"), "switched").alias("now")).select("name", "now.*")
        batches = records.where("batch_id IS NOT NULL").groupBy("name", "folder").agg(F.collect_set(BATCH).alias("batches"))
        for name, folder, definition, batches in now.join(batches, ["name", "folder"], "left").select(
                "name", "folder", "definition", "batches").collect():
            self.folders[name] = folder
            if not self.exists(name):
                self._define(name, definition)
                for batch in batches or ():
                    self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD PARTITION ({BATCH} = '{batch}')")

    def _record(self, rows: list[tuple]) -> None:
        """Keep records under the root; those of one call appear together, as one file."""
        now = time.time_ns()
        rows = [(name, folder, now, definition, batch) for name, folder, definition, batch in rows]
        (self.spark.createDataFrame(rows, RECORDS_SCHEMA).coalesce(1)
         .write.mode("append").json(f"{self.root}/table_folders"))

    def _switch_folders(self, folders: dict[str, str], definitions: dict[str, str]) -> None:
        self._record([(name, folder, definitions[name], None) for name, folder in folders.items()])
        self.folders.update(folders)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.db}.{table}")

    # -- definition -------------------------------------------------------
    def definition(self, spec: TableSpec, layout: bool = False, partition_by: str | None = None, extra: str = "") -> str:
        """Columns and clauses of a table's CREATE statement.

        With ``layout`` the table is bucketed by its layout key and sorted by
        its sort key, so joins and aggregations on the layout key need no
        exchange and scans on the sort key skip row groups.
        """
        clauses = ""
        if partition_by:
            clauses += f" PARTITIONED BY (`{partition_by}`)"
        if layout and spec.layout_key:
            clauses += (f" CLUSTERED BY (`{spec.layout_key}`) SORTED BY (`{spec.sort_key}`)"
                        f" INTO {self.buckets} BUCKETS")
        return f"({spec.ddl_columns()}{extra}) USING parquet{clauses}"

    def _define(self, name: str, definition: str) -> None:
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} {definition} LOCATION '{self.location(name)}'")

    def create(self, spec: TableSpec, layout: bool = False, partition_by: str | None = None, extra: str = "") -> None:
        """CREATE TABLE IF NOT EXISTS from a spec; see ``definition``."""
        self._define(spec.name, self.definition(spec, layout, partition_by, extra))

    def drop(self, spec: TableSpec | str) -> None:
        name = spec if isinstance(spec, str) else spec.name
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def reset(self, specs: tuple[TableSpec, ...] = ALL_TABLES, layout: bool = False, batched: bool = False) -> None:
        """Drop, then create, the given tables (all seven by default).

        The tables are re-created at fresh locations so that no row of an
        earlier run is visible; earlier folders are left to the retention
        policy of the storage.  ``batched`` tables take rows by ``add_batch``.
        """
        extra = (BATCH, f", {BATCH} STRING") if batched else (None, "")
        definitions = {spec.name: self.definition(spec, layout, *extra) for spec in specs}
        for spec in specs:
            self.drop(spec)
        generation = uuid.uuid4().hex[:8]
        self._switch_folders({name: f"{name}-{generation}" for name in definitions}, definitions)
        for name, definition in definitions.items():
            self._define(name, definition)

    def ensure(self, specs: tuple[TableSpec, ...] = ALL_TABLES, layout: bool = False) -> None:
        for spec in specs:
            self.create(spec, layout=layout)

    # -- access -----------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        # Writes from a streaming micro-batch go through that batch's own
        # session; refresh so this session does not use a stale file listing.
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def row_count(self, name: str) -> int:
        return self.table(name).count()

    def max_value(self, name: str, column: str) -> int | None:
        return self.table(name).agg(F.max(column)).first()[0]

    # -- writes -----------------------------------------------------------
    def _layout_frame(self, spec: TableSpec, df: DataFrame, layout: bool) -> DataFrame:
        if not layout:
            return df
        if spec.layout_key:
            # One task per bucket, so a write adds one file to each bucket; adaptive
            # execution splits a bucket that a frequent key makes too large for one task.
            return df.hint("rebalance", self.buckets, spec.layout_key)
        # Unbucketed tables: range-partition and sort by the sort key so each
        # file covers a narrow key range and scans can skip row groups.
        return df.repartitionByRange(spec.sort_key).sortWithinPartitions(spec.sort_key)

    def append(self, spec: TableSpec, df: DataFrame, layout: bool = False,
               skip_checks: tuple[str, ...] = ()) -> None:
        """Append rows, checking constraints in the write's own tasks."""
        self.create(spec, layout=layout)
        checked = guarded(df, spec, skip=skip_checks)
        self._layout_frame(spec, checked, layout).write.insertInto(self.qualified(spec.name))

    def overwrite(self, spec: TableSpec, df: DataFrame, layout: bool = False) -> None:
        """Replace a table's rows in one step.

        The new rows are checked and written to a new folder, and the table is
        switched to it once the write has committed.  A write that fails or is
        stopped leaves the old rows in place.  Earlier folders are left to the
        retention policy of the storage.
        """
        self.create(spec, layout=layout)
        folder = f"{spec.name}-{uuid.uuid4().hex[:8]}"
        incoming = self.qualified(folder.replace("-", "_"))
        location = f"{self.root}/{folder}"
        self.spark.sql(f"CREATE TABLE {incoming} LIKE {self.qualified(spec.name)} LOCATION '{location}'")
        try:
            self._layout_frame(spec, guarded(df, spec), layout).write.insertInto(incoming)
        finally:
            self.spark.sql(f"DROP TABLE {incoming}")  # the definition only: its files stay
        self._switch_folders({spec.name: folder}, {spec.name: self.definition(spec, layout)})
        self.spark.sql(f"ALTER TABLE {self.qualified(spec.name)} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(self.qualified(spec.name))

    def batches(self, name: str) -> set[str]:
        """The batches that a batched table holds."""
        return {row[0].partition("=")[2] for row in self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect()}

    def add_batch(self, spec: TableSpec, df: DataFrame, batch: str) -> None:
        """Add a batch of rows to a batched table in one step, unless the table has it already.

        Readers see a batch once the catalog knows its partition, which happens
        after all its files are written.  What a stopped write left is replaced.
        ``record_batch`` makes it known to later sessions.
        """
        view = f"_batch_{uuid.uuid4().hex}"
        guarded(df, spec).createOrReplaceTempView(view)
        df.sparkSession.sql(f"INSERT OVERWRITE {self.qualified(spec.name)} PARTITION ({BATCH} = '{batch}') SELECT * FROM {view}")
        self.spark.catalog.dropTempView(view)

    def record_batch(self, names: list[str], batch: str) -> None:
        """Let sessions that know only the root find a batch in the tables that hold it."""
        self._record([(name, self.folders[name], None, batch) for name in names])

    def written(self, df: DataFrame, label: str) -> DataFrame:
        """``df`` written to a new folder for intermediate results and read back, so its size is known."""
        path = f"{self.root}/_scratch/{label}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def analyze(self, name: str, columns: bool = False) -> None:
        """Refresh the table's statistics (size and row count) for the optimizer.

        Join planning uses the table-level figures; ``columns=True`` also
        collects per-column statistics, for sessions with cost-based
        optimisation on.
        """
        suffix = " FOR ALL COLUMNS" if columns else ""
        self.spark.sql(f"ANALYZE TABLE {self.qualified(name)} COMPUTE STATISTICS{suffix}")
