"""Structured Streaming jobs over landed adverts and site feeds.

Every job is restartable from its checkpoint folder. Micro-batches only add files to a table,
and what is read from it doesn't change when one is added twice, as happens after a failure.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kyujin.functions.dates import utc_date
from kyujin.functions.text import nfkc
from kyujin.operators import standardize as std
from kyujin.operators.current import is_not_older, latest_copies
from kyujin.operators.lookups import skills_in_text
from kyujin.session import ensure_checkpoint_dir
from kyujin.sources import feeds
from kyujin.sources.batches import read_if_written
from kyujin.sources.raw_zone import POSTINGS_SCHEMA

COPIES, SKILLS, CHANGES, DAYS = "copies", "skills", "skill_changes", "days"


def read_postings_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed advert files as an unbounded stream.

    All that has landed when a run starts is one micro-batch. ``files_per_trigger`` cuts it into
    smaller ones, oldest files first; but files that landed together have no order among them.
    """
    files = spark.readStream.schema(POSTINGS_SCHEMA)
    return (files.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else files).parquet(landing)


def _run(query_writer, checkpoint: str) -> StreamingQuery:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


# ---------------------------------------------------------------- latest copies


def ingest_latest_copies(stream: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Run the stream to the end of the available input; return the latest-fetched copy per posting_id."""

    def append(batch: DataFrame, epoch: int) -> None:
        latest_copies(batch).write.mode("append").parquet(f"{table_root}/{COPIES}")

    _run(stream.writeStream.foreachBatch(append), checkpoint)
    return latest_copies(stream.sparkSession.read.schema(stream.schema).parquet(f"{table_root}/{COPIES}"))


# ---------------------------------------------------------------- running skill counts


def with_skills(adverts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Adverts with their canonical skills (title, requirements and preferred text)."""
    cols = ["raw_title", "requirements_raw", "preferred_raw"]
    df = std.skill_text(adverts.withColumns({f"_k_{c}": nfkc(F.col(c)) for c in cols}))
    return skills_in_text(df, "_skill_text", aliases).select("posting_id", "fetched_at", "batch_id", "skills")


def skill_changes(incoming: DataFrame, stored: DataFrame | None) -> DataFrame:
    """(skill, change) of the counts when incoming adverts replace the stored ones that are not newer.

    Both sides grow with the adverts, so neither may go to every executor through the driver.
    """
    if stored is None:
        newer = incoming.withColumn("old", F.array().cast("array<string>"))
    else:
        old = stored.select("posting_id", F.col("fetched_at").alias("of"), F.col("batch_id").alias("ob"), F.col("skills").alias("old"))
        newer = incoming.hint("merge").join(old, "posting_id", "left").filter(
            F.col("of").isNull() | is_not_older(F.col("fetched_at"), F.col("batch_id"), F.col("of"), F.col("ob")))
    return newer.select(F.explode("skills").alias("skill"), F.lit(1).alias("change")).unionByName(
        newer.select(F.explode("old").alias("skill"), F.lit(-1).alias("change"))).groupBy("skill").agg(F.sum("change").alias("change"))


def running_skill_counts(stream: DataFrame, aliases: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """(skill, postings) over current adverts, corrected when a newer copy changes an advert's skills.

    Each micro-batch writes how it changes the counts, and then its adverts' skills. One that is
    run again leaves out what it wrote before, so it writes the same changes, which count once.
    """
    spark = stream.sparkSession
    sitting = "s-" + hashlib.md5(checkpoint.encode()).hexdigest()
    ensure_checkpoint_dir(spark)

    def apply(batch: DataFrame, epoch: int) -> None:
        own, place = batch.sparkSession, f"sitting={sitting}/epoch={epoch}"
        incoming = with_skills(latest_copies(batch), aliases).checkpoint()
        stored = read_if_written(own, f"{table_root}/{SKILLS}")
        if stored is not None:
            before = stored.filter((F.col("sitting") != sitting) | (F.col("epoch") < epoch)).drop("sitting", "epoch")
            stored = latest_copies(before.hint("merge").join(incoming.select("posting_id"), "posting_id", "left_semi"))
        skill_changes(incoming, stored).write.mode("append").parquet(f"{table_root}/{CHANGES}/{place}")
        incoming.write.mode("append").parquet(f"{table_root}/{SKILLS}/{place}")

    _run(stream.writeStream.foreachBatch(apply), checkpoint)
    changes = spark.read.parquet(f"{table_root}/{CHANGES}").dropDuplicates(["sitting", "epoch", "skill"])
    return changes.groupBy("skill").agg(F.sum("change").alias("postings")).filter("postings > 0")


# ---------------------------------------------------------------- daily counts by fetch time


def daily_platform_counts(stream: DataFrame, table_root: str, checkpoint: str, lateness: str = "60 days") -> DataFrame:
    """Rows and distinct adverts per site and fetch day (UTC), keeping rows up to ``lateness`` late.

    The stateful window aggregate runs in update mode; its state is dropped once the watermark
    (latest fetch time minus the allowance) passes a day. Counts only grow, so of what the
    micro-batches wrote the largest holds. Rows that come later than allowed can't be counted
    any more: the job then fails, so that it can be run anew with a larger allowance. Files that
    landed together belong in one micro-batch, or the newest of them may pass the days of the rest.
    """

    def append(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("append").parquet(f"{table_root}/{DAYS}")

    counted = (stream.withWatermark("fetched_at", lateness)
               .groupBy(F.window("fetched_at", "1 day"), "source_platform", "posting_id")
               .agg(F.count("*").alias("rows"))
               .select("source_platform", utc_date(F.col("window.start")).alias("day"), "posting_id", "rows"))
    done = _run(counted.writeStream.outputMode("update").foreachBatch(append), checkpoint)
    dropped = sum(s["numRowsDroppedByWatermark"] for p in done.recentProgress for s in p["stateOperators"])
    if dropped:
        raise RuntimeError(f"{dropped} advert groups were fetched over {lateness} before they landed and are not counted")
    days = stream.sparkSession.read.schema(counted.schema).parquet(f"{table_root}/{DAYS}")
    return days.groupBy("source_platform", "day", "posting_id").agg(F.max("rows").alias("rows")).groupBy("source_platform", "day").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count("*").alias("adverts"))


# ---------------------------------------------------------------- feed validation

FEED_SCHEMA = "record_id bigint, batch_id bigint, source_platform string, received_at timestamp, payload string"


def read_feed_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def validate_feed_stream(stream: DataFrame, out: str, checkpoint: str) -> tuple[str, str]:
    """Map feed records as they arrive into ``out/valid``; non-objects go to ``out/quarantine``.

    Both are file sinks, whose commit logs make the output exactly-once across restarts.
    """
    parsed = feeds.parse_payload(stream)
    valid = feeds.mapped_fields(parsed)
    bad = parsed.filter(~F.col("_is_object")).select(
        "record_id", "batch_id", "source_platform", "received_at",
        F.when(F.col("_v").isNull(), F.lit("invalid_json")).otherwise(F.lit("not_an_object")).alias("reason"), "payload")
    _run(valid.writeStream.format("parquet").option("path", f"{out}/valid"), f"{checkpoint}/valid")
    _run(bad.writeStream.format("parquet").option("path", f"{out}/quarantine"), f"{checkpoint}/quarantine")
    return f"{out}/valid", f"{out}/quarantine"
