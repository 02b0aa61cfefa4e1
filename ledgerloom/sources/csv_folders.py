"""Folders of CSV files as landing rows, and a catalog file as catalog rows.

Spark's executors read the files, so the folders can be in any store that Spark reads.  Spark hides
files whose names start with ``_`` or ``.``.  A load must not miss them, so they are read
through a view that gives each of them another name.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.catalog import CATALOG_FILE_NAME, catalog_from_files
from ledgerloom.sources.landing import LANDING_COLUMNS

FILES = "path string, content binary"


def _visible_files(spark: SparkSession, folders: list[str], nested: bool) -> DataFrame:
    """Files in ``folders`` that Spark lists; ``nested`` says that subfolders are read as well, for the caller to drop.

    Spark lists and reads many folders at once.  It has the names of empty files but gives no rows for them, and a
    load must report them.
    """
    read = spark.read.format("binaryFile").option("recursiveFileLookup", nested).load(folders).select("path", "content")
    # One string for all names, since fetching them one by one takes long.  They are URLs, without line ends.
    urls = spark.sparkContext._jvm.org.apache.hadoop.util.StringUtils.join("\n", read._jdf.inputFiles())
    if not urls:
        return read
    listed = spark.createDataFrame([(re.sub("^file:/+", "file:/", unquote(url)),) for url in urls.split("\n")], "path string")
    return read.unionByName(listed.join(read.select("path"), "path", "left_anti").withColumn("content", F.lit(b"")))


def _unlisted(spark: SparkSession, folders: list) -> tuple[list, bool]:
    """Files directly in ``folders`` that Spark does not list, and whether a subfolder is named like a partition.

    Each store lists all its folders in one call; only what is found passes through here.
    """
    context = spark.sparkContext
    hadoop, conf = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
    stores = {}
    for path in folders:
        uri = path.toUri()
        stores.setdefault((uri.getScheme(), uri.getAuthority()), []).append(path)
    hidden, partitions = [], False
    for paths in stores.values():
        array = context._gateway.new_array(hadoop.Path, len(paths))
        for k, path in enumerate(paths):
            array[k] = path
        for file in paths[0].getFileSystem(conf).listStatus(array, hadoop.GlobFilter("{[_.]*,*=*}")):
            name = file.getPath().getName()
            if file.isDirectory():
                partitions = partitions or "=" in name
            elif name[0] in "_." and name.lower().endswith(".csv"):
                hidden.append(file)
    return hidden, partitions


def _hidden_files(spark: SparkSession, files: list) -> DataFrame:
    """Files that Spark does not list, read through a view that gives each of them another name."""
    found = [(file.getPath().toString(), file.getPath().toUri().toString(), file.getLen()) for file in files]
    view = f"hidden-{uuid.uuid4().hex[:12]}"
    shown = {f"viewfs://{view}/{k}.csv": path for k, (path, _, size) in enumerate(found) if size}
    rows = spark.createDataFrame([(path, b"") for path, _, size in found if not size], FILES)
    if shown:
        links = {f"fs.viewfs.mounttable.{view}.link./{k}.csv": uri for k, (_, uri, size) in enumerate(found) if size}
        names = spark.createDataFrame(list(shown.items()), "shown string, own_path string")
        read = spark.read.format("binaryFile").options(**links).load(list(shown)).select(F.col("path").alias("shown"), "content")
        rows = rows.unionByName(read.join(names, "shown").select(F.col("own_path").alias("path"), "content"))
    return rows


def read_csv_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    """One landing row per file directly in ``folders``, zero-length ones included.

    ``drop_name`` is the folder as given and ``content`` the file's text as UTF-8;
    ``arrived_at`` is NULL.  ``file_id`` is a hash of the path, so it is the same whenever the
    file is read.  Of the files that Spark hides, only those named ``.csv`` are read.  A folder given
    twice is read once.
    """
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    given, paths = {}, []
    for folder in folders:
        path = hadoop.Path(folder)
        path = path.getFileSystem(conf).makeQualified(path)
        if (name := path.toString()) not in given:
            given[name] = folder.rstrip("/")
            paths.append(path)
    hidden, nested = _unlisted(spark, paths)
    files = _visible_files(spark, list(given), nested)
    files = files.unionByName(_hidden_files(spark, hidden)) if hidden else files
    names = spark.createDataFrame(list(given.items()), "parent string, drop_name string")
    # The folders come from the driver's own list, so they can be sent to every task.
    return files.withColumn("parent", F.regexp_replace("path", r"/[^/]*\z", "")).join(F.broadcast(names), "parent").select(
        F.xxhash64("path").alias("file_id"),
        "drop_name",
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.lit(None).cast("timestamp_ntz").alias("arrived_at"),
        F.decode("content", "UTF-8").alias("content"),
    ).select(*LANDING_COLUMNS)


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """The column catalog in the CSV file at ``path``, or in the one file of the folder ``path``."""
    # This way of reading gives an empty file as well.
    file = spark.createDataFrame(spark.sparkContext.binaryFiles(path), FILES).select(
        F.lit(0).alias("file_id"), F.lit(CATALOG_FILE_NAME).alias("file_name"), F.decode("content", "UTF-8").alias("content"))
    return catalog_from_files(file).drop("file_id")
