"""File sources and sinks: CSV, Parquet and JSON lines, plus output folders.

CSV is written and read with doubled quotes (``escape='"'``), multi-line
cells, ``""`` for an empty string and ``\\N`` for null, so every cell survives a
round trip.
Outputs go under one root folder taken from the session: the
``pairforge.output.dir`` setting, else ``spark.checkpoint.dir`` (the shared
folder a cluster names for checkpoints).  Every
run writes to a fresh sub-folder, so nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "nullValue": "\\N", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

CSV_WRITE_OPTIONS = CSV_OPTIONS | {"emptyValue": '""'}

EXPORT_FORMATS = ("csv", "parquet", "json")


def output_root(spark: SparkSession) -> str:
    conf = spark.conf
    for key in ("pairforge.output.dir", "spark.checkpoint.dir"):
        v = conf.get(key, None)
        if v:
            return v.rstrip("/")
    try:
        v = spark.sparkContext.getCheckpointDir()
        if v:
            return v.rstrip("/")
    except Exception:
        pass
    if spark.sparkContext.master.startswith("local"):  # one machine: a temporary folder is shared by all
        conf.set("pairforge.output.dir", tempfile.mkdtemp(prefix="pairforge-"))
        return conf.get("pairforge.output.dir")
    raise ValueError("set pairforge.output.dir or spark.checkpoint.dir to a folder that driver and executors share")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the output root."""
    return f"{output_root(spark)}/pairforge/{job}/{uuid.uuid4().hex}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table lies at ``path``.  Only a missing path counts as
    none; any other error, such as a denied permission, is raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def write_csv(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv`; all columns typed by ``schema``."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def write_json(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def export(df: DataFrame, fmt: str, path: str) -> str:
    """Write ``df`` as csv, parquet or json (JSON lines) chosen by a
    case-insensitive name; any other name raises before anything is written."""
    name = (fmt or "").strip().lower()
    if name not in EXPORT_FORMATS:
        raise ValueError(f"unsupported export format {fmt!r}; choose one of {', '.join(EXPORT_FORMATS)}")
    if name == "csv":
        return write_csv(df, path)
    if name == "parquet":
        return write_parquet(df, path)
    return write_json(df, path)


def read_export(spark: SparkSession, fmt: str, path: str, schema: T.StructType) -> DataFrame:
    name = fmt.strip().lower()
    if name == "csv":
        return read_csv(spark, path, schema)
    if name == "parquet":
        return spark.read.schema(schema).parquet(path)
    return spark.read.schema(schema).json(path)


def checkpoint_to_table(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Cut lineage by writing ``df`` as Parquet under the output root and
    reading it back (survives executor loss, unlike a local checkpoint)."""
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)
