"""The raw zone: landed adverts stored as one Parquet folder per site.

Each run is written to a folder of its own, partitioned by site, so that a reader can prune
sites, and is then logged. Readers see exactly the last logged run, never a mix, and nothing is
deleted. Each write task emits at most one file per site present in its partition: the rows are
not shuffled by site, because seven site keys are far too few to spread a large table.

Files written by other tools may disagree on column types (a salary stored as double, an all-null
column stored as int or null type, a column left out). ``read_raw_zone`` first gathers the stored
schema of every file, then reads all files of one schema in one scan, converts their columns to
the declared types, and unions the scans by name.
"""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kyujin.sources.batches import log_batches, logged_batches, new_run

POSTINGS_SCHEMA = T.StructType([
    T.StructField("posting_id", T.StringType()),
    T.StructField("source_posting_id", T.StringType()),
    T.StructField("source_platform", T.StringType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("raw_title", T.StringType()),
    T.StructField("location_raw", T.StringType()),
    T.StructField("salary_min", T.LongType()),
    T.StructField("salary_max", T.LongType()),
    T.StructField("salary_type", T.StringType()),
    T.StructField("salary_text", T.StringType()),
    T.StructField("employment_type", T.StringType()),
    T.StructField("agency", T.StringType()),
    T.StructField("posted_at", T.StringType()),
    T.StructField("description_raw", T.StringType()),
    T.StructField("requirements_raw", T.StringType()),
    T.StructField("preferred_raw", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])


SITE = "source_platform"


def write_raw_zone(postings: DataFrame, root: str) -> str:
    """Write the adverts as the zone's newest run, one folder per site; return the run's folder."""
    run = new_run()
    postings.write.partitionBy(SITE).parquet(f"{root}/run={run}")
    log_batches(postings.sparkSession, root, run, [None])  # a zone is one whole
    return f"{root}/run={run}"


def last_run(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete run, or None where none was logged."""
    logged = logged_batches(spark, root).head()
    return f"{root}/run={logged.run}" if logged else None


def read_zone_back(spark: SparkSession, root: str, schema: T.StructType = POSTINGS_SCHEMA) -> DataFrame:
    """Read the last complete run of a zone with the declared schema (site from the folder)."""
    run = last_run(spark, root)
    if run is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(run).select(*schema.fieldNames())


def stored_files(spark: SparkSession, root: str) -> dict[str, str]:
    """The site of every Parquet file under a zone: its first folder there, with or without ``source_platform=``."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(root)
    inside = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/"
    paths = [r.path for r in listed.select("path").collect()]
    return {p: p.split(inside, 1)[1].split("/")[0].removeprefix(f"{SITE}=") for p in paths}


def stored_schemas(spark: SparkSession, paths: list[str], at_once: int = 16) -> dict[str, T.StructType]:
    """The schema in the footer of every file."""
    with ThreadPoolExecutor(at_once) as pool:
        return dict(zip(paths, pool.map(lambda p: spark.read.parquet(p).schema, paths), strict=True))


def _exact_cast(name: str, stored: T.DataType, declared: T.DataType):
    """Convert a stored column to the declared type; a fraction that is to be a whole number fails loudly."""
    c = F.col(name)
    if isinstance(stored, T.NullType):
        return F.lit(None).cast(declared)
    if isinstance(declared, (T.LongType, T.IntegerType)) and isinstance(stored, (T.DoubleType, T.FloatType, T.DecimalType)):
        lost = F.raise_error(F.concat(F.lit(f"{name} holds a fraction: "), c.cast("string")))
        return F.when(c.isNull() | F.isnan(c.cast("double")), None).when(c == F.floor(c), c.try_cast(declared)).otherwise(lost.cast(declared))
    return c.try_cast(declared)


def read_raw_zone(spark: SparkSession, root: str, platforms: list[str] | None = None,
                  schema: T.StructType = POSTINGS_SCHEMA) -> tuple[DataFrame, list[tuple[str, str, str, str]]]:
    """Read every site folder's files by their own schemas and union them with the declared types.

    Returns the table and a drift report: (site, column, stored type, declared type) for each
    column that some file of the site stores under another type (``missing`` where a file lacks
    it). An all-null column stored under another type becomes null; salaries stored as double
    become exact bigints. The site comes from the folder name. Of a zone written by
    ``write_raw_zone`` the last complete run is read. There are as many scans as schemas.
    """
    root = last_run(spark, root) or root
    sites = {p: site for p, site in stored_files(spark, root).items() if not platforms or site in platforms}
    alike = defaultdict(list)
    for path, stored in stored_schemas(spark, sorted(sites)).items():
        alike[stored.json()].append((path, stored))
    scans, drift = [], set()
    folder = F.url_decode(F.replace(F.element_at(F.split("_metadata.file_path", "/"), F.lit(-2)), F.lit("+"), F.lit("%2B")))
    for files in alike.values():
        stored, columns = files[0][1], [F.regexp_replace(folder, f"^{SITE}=", "").alias(SITE)]
        kinds = {f.name: f.dataType for f in stored.fields}
        for field in schema.fields:
            if field.name == SITE:
                continue
            kind = kinds.get(field.name)
            columns.append((F.lit(None).cast(field.dataType) if kind is None else _exact_cast(field.name, kind, field.dataType)).alias(field.name))
            if kind != field.dataType:
                found = "missing" if kind is None else kind.simpleString()
                drift |= {(sites[p], field.name, found, field.dataType.simpleString()) for p, _ in files}
        read = spark.read.schema(stored).option("recursiveFileLookup", "true").parquet(*[p for p, _ in files])
        scans.append(read.select(*columns).select(*schema.fieldNames()))
    out = scans[0] if scans else spark.createDataFrame([], schema)
    for more in scans[1:]:
        out = out.unionByName(more)
    return out, sorted(drift)


def drift_report(spark: SparkSession, drift: list[tuple[str, str, str, str]]) -> DataFrame:
    """The drift list of ``read_raw_zone`` as a table."""
    return spark.createDataFrame(drift, "site string, column_name string, stored_type string, declared_type string")
