"""Durable table storage on any Hadoop-compatible file system.

Tables are stored as a sequence of immutable *versions*: every write goes to a new
sub-folder ``v=<number>-<token>`` and is visible only once Spark's ``_SUCCESS`` marker
exists. Readers take the highest committed version. Nothing is ever deleted or
overwritten, so a crash in the middle of a write leaves the previous version intact and
a rerun can simply write again. Retention of old versions is left to the operator.

The root folder is the shared folder the cluster names in ``spark.checkpoint.dir``
(or ``tessera.tables.dir`` when set). On a local master with neither set, a fresh
scratch folder is created for the session.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_ROOT: dict[int, str] = {}


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path`` (any supported scheme)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, p


def tables_root(spark: SparkSession) -> str:
    """Shared folder that holds durable tables, stream progress and checkpoints."""
    explicit = spark.conf.get("tessera.tables.dir", None)
    if explicit:
        return explicit.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    key = id(spark.sparkContext)
    if key in _LOCAL_ROOT:
        return _LOCAL_ROOT[key]
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # SparkContext appends a per-application folder; keep the shared parent so that
        # a restarted application finds the same tables.
        return current.rstrip("/").rsplit("/", 1)[0]
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(_LOCAL_ROOT[key] + "/rdd-checkpoints")
    return _LOCAL_ROOT[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable shared folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tables_root(spark) + "/rdd-checkpoints")


def source_tag(*inputs: str) -> str:
    """Short stable tag naming a set of inputs, so tables derived from different
    inputs never share a location."""
    digest = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()
    return digest[:12]


def table_path(spark: SparkSession, name: str, *inputs: str) -> str:
    """Location of the durable table ``name`` derived from ``inputs``."""
    path = f"{tables_root(spark)}/tessera/{name}"
    if inputs:
        path += f"/src={source_tag(*inputs)}"
    return path


def committed_versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Committed versions of a table as ``(number, folder)``, oldest first.

    One glob over the ``_SUCCESS`` markers finds them all, so the cost does not grow
    with one file-system call per version."""
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    pattern = spark._jvm.org.apache.hadoop.fs.Path(p, "v=*/_SUCCESS")
    markers = fs.globStatus(pattern) or []
    out = []
    for status in markers:
        folder = status.getPath().getParent()
        number = folder.getName()[2:].split("-", 1)[0]
        if number.isdigit():
            out.append((int(number), folder.toString()))
    out.sort()
    return out


def latest_version(spark: SparkSession, path: str) -> tuple[int, str] | None:
    versions = committed_versions(spark, path)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest committed version of a table, or ``None`` when there is none."""
    latest = latest_version(spark, path)
    if latest is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(latest[1])


def version_token(folder: str) -> str:
    """The token part of a version folder name ``v=<number>-<token>``."""
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    return name.split("-", 1)[1] if "-" in name else ""


def read_all_versions(spark: SparkSession, path: str, schema) -> DataFrame:
    """All committed versions of an append-only table, as one DataFrame."""
    folders = [f for _, f in committed_versions(spark, path)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A short fingerprint of an input: the path, size and modification time of every
    file under it. Equal fingerprints mean the job would read the same bytes.

    Spark lists the files and adds up a hash of each; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    mark = F.struct("path", "length", "modificationTime")
    sums = [F.sum(F.xxhash64(F.lit(seed), mark).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return files.agg(F.substring(F.sha1(F.concat_ws(":", F.count("*"), *sums)), 1, 16)).first()[0]


def write_version(
    df: DataFrame,
    path: str,
    number: int | None = None,
    partition_by: list[str] | None = None,
    token: str | None = None,
) -> str:
    """Write ``df`` as a new committed version of the table at ``path``.

    ``number`` defaults to one past the newest committed version; ``token`` (default
    random) is kept in the folder name so a job can recognise what produced it.
    Writing never touches existing versions; the version becomes visible once the
    write commits.
    """
    spark = df.sparkSession
    if number is None:
        latest = latest_version(spark, path)
        number = 0 if latest is None else latest[0] + 1
    target = f"{path}/v={number:010d}-{token or uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target
