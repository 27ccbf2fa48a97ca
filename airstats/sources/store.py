"""The stores jobs read and write.

* Readings store: typed readings as Parquet partitioned by UTC ``day`` and,
  once a day holds many rows, by a hash ``bucket`` of the station. Appends add
  files to partitions; a migration replaces the store; a merge by station
  rewrites only the days and buckets it touches (dynamic overwrite).
* Station store: city lists as Parquet partitioned by a hash ``bucket`` of the
  city, so that the number of files follows the rows and not the cities.
* Both keep their number of buckets in ``_layout``, which readers of the
  table skip. A partition that loses its last row keeps a tombstone row (null
  station id), as a dynamic overwrite would leave it alone; readers drop it.
* Rejects: append-only Parquet tables with a ``reason``.
* JSON lines: the per-city and per-station part-file folders of the
  original desktop collector can be read and written as well.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from airstats import schemas
from airstats.functions.time import utc_day
from airstats.operators.joins import broadcast_if_small
from airstats.sources.workspace import stored

READINGS_STORE_COLUMNS = [f.name for f in schemas.READINGS_STORE.fields]
# Order of rows within each written task: by day first, so a task keeps one
# file open at a time, then by code and station, so that Parquet row-group
# statistics let filters on ``param`` and ``station_id`` skip row groups.
STORE_SORT = ("day", "param", "station_id", "from_ts")
# Rows of a day, and of the city lists, for which another bucket is worth its files.
DAY_ROWS = 5_000_000
LIST_ROWS = 1_000_000
STATION_COLUMNS = [f.name for f in schemas.CITY_STATIONS.fields]


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table, or an empty frame of ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def buckets_of(spark: SparkSession, path: str) -> int | None:
    """The number of buckets of the store at ``path``; None if it was never given one."""
    layout = read_or_empty(spark, os.path.join(path, "_layout"), "buckets int").first()
    return layout and layout.buckets


def _keep_layout(spark: SparkSession, path: str, buckets: int) -> None:
    spark.range(1).select(F.lit(buckets).alias("buckets")).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "_layout"))


def _bucket(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")


def _tombstones(partitions: DataFrame, rows: DataFrame, by: list[str]) -> DataFrame:
    """A row without a station for each of the partitions that has no ``rows``."""
    empty = partitions.select(*by).distinct().join(rows.select(*by).distinct(), by, "left_anti")
    return empty.select(*[F.col(f.name) if f.name in by else F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema])


def to_store_rows(rows: DataFrame) -> DataFrame:
    """Typed readings in the store's column order, with their UTC day."""
    return rows.select("station_id", "from_ts", "till_ts", "param", "value",
                       utc_day("from_ts").alias("day"))


def read_readings_store(spark: SparkSession, path: str, stations: list[int] | None = None) -> DataFrame:
    """The typed readings store, without tombstones; of the given stations only, if any are named.

    Their rows are looked for in their own buckets, and dictionaries or Bloom
    filters let the reader skip row groups without them.
    """
    buckets = (stations and buckets_of(spark, path)) or 1
    rows = read_or_empty(spark, path, schemas.READINGS_STORE if buckets == 1 else f"{_ddl(schemas.READINGS_STORE)}, bucket int")
    if stations is not None:
        rows = rows.where(F.col("station_id").isin(stations))
        if buckets > 1:
            own = spark.createDataFrame([(s,) for s in stations], "station_id long").select(_bucket("station_id", buckets))
            rows = rows.where(F.col("bucket").isin([r.bucket for r in own.distinct().collect()]))
    return rows.where(F.col("station_id").isNotNull()).select(*READINGS_STORE_COLUMNS)


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table was written at ``path`` before."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as e:
        if any(x in str(e) for x in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return False
        raise


def _write_readings(rows: DataFrame, path: str, mode: str, buckets: int, partitions: str = "dynamic") -> None:
    """Write store rows with their ``bucket``, dealt out by partition, code and station.

    So a partition's rows meet in as few tasks, and so files, as their volume
    needs; a busy day is split. An overwrite replaces only the partitions that
    ``rows`` name if ``partitions`` is "dynamic", and all if it is "static".
    """
    by = ["day", "bucket"] if buckets > 1 else ["day"]
    order = [*by, *STORE_SORT[1:]]
    dealt = rows.select(*READINGS_STORE_COLUMNS, *by[1:]).repartitionByRange(*order[:-1]).sortWithinPartitions(*order)
    (dealt.write.mode(mode).option("partitionOverwriteMode", partitions)
     .option("parquet.bloom.filter.enabled#station_id", "true")
     .option("parquet.bloom.filter.expected.ndv#station_id", "10000")
     .partitionBy(*by).parquet(path))


def append_readings(rows: DataFrame, path: str) -> None:
    """Append typed readings to the store, into their partitions."""
    buckets = buckets_of(rows.sparkSession, path) or 1
    _write_readings(to_store_rows(rows).withColumn("bucket", _bucket("station_id", buckets)), path, "append", buckets)


def overwrite_readings(rows: DataFrame, path: str, buckets: int | None = None) -> None:
    """Replace the whole store with ``rows``, by default in as many buckets as its days' rows need."""
    rows = to_store_rows(rows).persist()
    if buckets is None:
        size = rows.agg(F.count("*").alias("rows"), F.count_distinct("day").alias("days")).first()
        buckets = -(-size.rows // (max(size.days, 1) * DAY_ROWS)) or 1
    _write_readings(rows.withColumn("bucket", _bucket("station_id", buckets)), path, "overwrite", buckets, "static")
    _keep_layout(rows.sparkSession, path, buckets)
    rows.unpersist()


def replace_station_rows(spark: SparkSession, stations: DataFrame, rows: DataFrame, path: str) -> None:
    """Replace the stored readings of ``stations`` with ``rows``; only partitions that hold either are rewritten."""
    buckets = buckets_of(spark, path) or 1
    with_bucket = lambda df: df.withColumn("bucket", _bucket("station_id", buckets))
    by, new = ["day", "bucket"], with_bucket(to_store_rows(rows))
    current = with_bucket(read_readings_store(spark, path))
    touched = stored(current.join(stations, "station_id", "left_semi").select(*by).union(new.select(*by)).distinct())
    kept = current.join(touched, by, "left_semi").join(stations, "station_id", "left_anti")
    # Stored first, as the write replaces the partitions that this reads.
    rewrite = stored(kept.select(*new.columns).union(new))
    _write_readings(rewrite.unionByName(_tombstones(touched, rewrite, by)), path, "overwrite", buckets)


def rewrite_changed(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Take over ``rows``, which hold every stored station, interval and code, where any of them ``differs``.

    Partitions in which none does keep their files.
    """
    buckets, by = buckets_of(spark, path) or 1, ["day", "bucket"]
    # Stored first, as the write replaces the partitions that this reads.
    placed = stored(rows.withColumn("day", utc_day("from_ts")).withColumn("bucket", _bucket("station_id", buckets)))
    touched = stored(placed.where("differs").select(*by).distinct())
    if not touched.isEmpty():
        rewrite = placed.join(broadcast_if_small(touched), by, "left_semi").select(*READINGS_STORE_COLUMNS, "bucket")
        _write_readings(rewrite, path, "overwrite", buckets)


def read_station_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored city lists, tombstones removed."""
    return (read_or_empty(spark, path, schemas.CITY_STATIONS)
            .where(F.col("station_id").isNotNull()).select(*STATION_COLUMNS))


def write_station_store(lists: DataFrame, path: str, buckets: int | None = None) -> None:
    """Replace all stored city lists, by default in as many buckets as their rows need."""
    buckets = buckets or -(-lists.count() // LIST_ROWS) or 1
    (lists.select(*STATION_COLUMNS, _bucket("city_id", buckets)).repartition("bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(path))
    _keep_layout(lists.sparkSession, path, buckets)


def overwrite_station_cities(spark: SparkSession, lists: DataFrame, cleared: DataFrame,
                             path: str) -> None:
    """Replace the lists of the cities in ``lists``, and empty those of the cities in ``cleared``.

    Only the buckets of these cities are rewritten.
    """
    buckets = buckets_of(spark, path)
    if not buckets:  # a store with a folder for each city, or none yet
        write_station_store(stored(read_station_store(spark, path)), path)
        buckets = buckets_of(spark, path)
    with_bucket = lambda df: df.withColumn("bucket", _bucket("city_id", buckets))
    cities = lists.select("city_id").union(cleared.select("city_id")).distinct()
    touched = with_bucket(cities).select("bucket").distinct()
    kept = with_bucket(read_station_store(spark, path)).join(touched, "bucket", "left_semi").join(cities, "city_id", "left_anti")
    rewrite = stored(kept.unionByName(with_bucket(lists.select(*STATION_COLUMNS))))
    (rewrite.unionByName(_tombstones(touched, rewrite, ["bucket"])).repartition("bucket")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))


def append_rejects(spark: SparkSession, rejects: DataFrame, path: str) -> None:
    """Append the rejects of responses that the table at ``path`` does not hold yet."""
    known = read_or_empty(spark, path, schemas.REJECTS).select("response").distinct()
    stored(rejects.join(known, "response", "left_anti").select(*schemas.REJECTS.names)).write.mode("append").parquet(path)


# JSON-lines layout of the original collector: a folder of part files per city list and per station.

LISTS_FOLDER, LIST_NAME = "installations", "_installations.json"
READINGS_FOLDER, READING_NAME = "measurements", "_measurement.json"


def folder_name() -> F.Column:
    """The name of the folder that a row's file lies in."""
    return F.url_decode(F.replace(F.element_at(F.split("_metadata.file_path", "/"), -2), F.lit("+"), F.lit("%2B")))


def read_json_station_lists(spark: SparkSession, pattern: str, cities: DataFrame) -> DataFrame:
    """Station lists from ``<slug>_installations.json/part-*`` folders matched by ``pattern``.

    The city comes from the folder name's slug, matched to the catalogue;
    folders of unknown slugs are skipped, and cities that share a slug each get
    its rows.
    """
    rows = spark.read.schema(schemas.JSON_STATION_ROW).json(pattern).withColumn("slug", F.regexp_extract(folder_name(), f"^(.*){LIST_NAME}$", 1))
    return (rows.join(broadcast_if_small(cities.select("city_id", "slug")), "slug")
            .select("city_id", F.col("id").alias("station_id"), "latitude", "longitude",
                    F.col("city").alias("address_city"), "country", "street", "number"))


def read_json_readings(spark: SparkSession, pattern: str) -> DataFrame:
    """Raw readings from the ``<id>_measurement.json/part-*`` folders that ``pattern`` matches, or that
    lie below it, in the stored shape.

    To name the folder above them is much faster for many stations, as each
    folder that is named counts as a table of its own.
    """
    return (spark.read.schema(schemas.JSON_READING_ROW).option("recursiveFileLookup", "true").json(pattern)
            .select(F.col("installationId").alias("station_id"),
                    F.col("fromDateTime").alias("from_datetime"),
                    F.col("tillDateTime").alias("till_datetime"),
                    F.col("paramName").alias("param"), "value",
                    F.lit(None).cast("int").alias("hour")))


def write_json_folders(rows: DataFrame, spread: str, path: str) -> None:
    """Write ``rows`` as JSON lines without null fields, into a folder below ``path`` named by their ``folder``.

    Spark can only write folders named ``folder=<value>``; once all are
    complete they are renamed, which moves no data.
    """
    # A fixed number of tasks, since adaptive execution would merge small ones by their
    # bytes, while making the many folders takes most of the time.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(tasks, "folder", spread).write.partitionBy("folder").json(path)
    jvm = rows.sparkSession._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(rows.sparkSession._jsparkSession.sessionState().newHadoopConf())
    names = [f.getPath().getName() for f in files.listStatus(root)]

    def rename(name: str) -> None:
        if not files.rename(jvm.org.apache.hadoop.fs.Path(root, name), jvm.org.apache.hadoop.fs.Path(root, unquote(name.removeprefix("folder=")))):
            raise OSError(f"{path}/{name} could not be renamed")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(rename, [n for n in names if n.startswith("folder=")]))


def write_json_station_lists(lists: DataFrame, cities: DataFrame, path: str) -> None:
    """City lists as JSON lines, one folder per slug; lists of cities missing from ``cities`` are left out."""
    rows = lists.join(broadcast_if_small(cities.select("city_id", "slug")), "city_id")
    write_json_folders(rows.select(F.col("station_id").alias("id"), "latitude", "longitude", F.col("address_city").alias("city"),
                                    "country", "street", "number", F.concat("slug", F.lit(LIST_NAME)).alias("folder")), "id", path)


def write_json_readings(rows: DataFrame, path: str) -> None:
    """Raw readings as JSON lines, one folder per station."""
    write_json_folders(rows.select(F.col("station_id").alias("installationId"),
                                    F.col("from_datetime").alias("fromDateTime"),
                                    F.col("till_datetime").alias("tillDateTime"),
                                    F.col("param").alias("paramName"), "value",
                                    F.concat(F.col("station_id").cast("string"), F.lit(READING_NAME)).alias("folder")), "fromDateTime", path)
