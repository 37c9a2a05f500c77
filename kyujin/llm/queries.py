"""Each job of this package over a folder of tables, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kyujin.llm.curve_search import search
from kyujin.llm.licenses import index_licenses
from kyujin.llm.mixture import mix_sources
from kyujin.llm.packing import pack_documents
from kyujin.llm.secrets import find_secrets
from kyujin.llm.simhash import near_duplicates
from kyujin.llm.token_files import read_token_files, write_token_files
from kyujin.llm.tokens import ship_tokenizer, token_count
from kyujin.llm.toxicity import ToxicityModel, fit_toxicity
from kyujin.llm.url_filter import judge_urls
from kyujin.llm.vector_groups import group_vectors
from kyujin.llm.whitening import complete, fit_whitening
from kyujin.session import work_path

BYTE_TOKENIZER, WORD_TOKENIZER = "byte_bpe_50k.json", "word_bpe_49k.json"

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
             ("block", "net/fr/")]

#: The open crawl is one source; all others are curated.
CRAWL = ["src0"]
#: English is held to half of each domain, and the crawl to a quarter of the whole. Sources of a language weigh the same.
MIX_WEIGHTS = {("crawl",): 1.0, ("curated",): 3.0, **{(d, "en"): 3.0 for d in ("crawl", "curated")}}


def mix_levels() -> dict[str, Column]:
    return {"domain": F.when(F.col("source").isin(CRAWL), "crawl").otherwise("curated"), "lang": F.col("lang"), "source": F.col("source")}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; no label of a held-out one was seen in training."""
    docs = _table(spark, folder, "documents")
    model = toxicity_model(docs, _table(spark, folder, "labels"))
    return docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as files of coded token ids, read them back, and say where each document lies."""
    path = work_path(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), ship_tokenizer(spark, BYTE_TOKENIZER), 2, path)
    return read_token_files(spark, path)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The allow or block verdict of every page's URL, and the rule behind it."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def mix_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are read in which epoch, so that the sources' tokens meet their target weights."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    tokens = token_count(F.col("text"), ship_tokenizer(spark, WORD_TOKENIZER))
    return mix_sources(docs, tokens, mix_levels(), MIX_WEIGHTS).select("row.doc_id", "domain", "lang", "source", "epoch")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document id of its group."""
    return near_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and representative of each vector among those of its label."""
    return group_vectors(_table(spark, folder, "embeddings"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return search(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, and how many of them look live."""
    return find_secrets(_table(spark, folder, "documents"), F.col("source"), F.concat_ws("/", "source", "lang"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    return pack_documents(_table(spark, folder, "documents"), ship_tokenizer(spark, WORD_TOKENIZER), 1)


#: Notices that are counted by themselves, beside all other signs of a licence.
BASE_NOTICES = ["under the mit license", "apache license version 2", "cc by nc"]


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names or quotes, and how surely: 1 for a notice, less for an edited licence text."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", index_licenses(docs).scan(F.col("text")).alias("found")).select(
        "doc_id", "found.*", F.filter("found.places", lambda p: p["notice"].isin(BASE_NOTICES)).alias("base"))
    labels = {c: F.array_join(F.array_sort(F.array_distinct(of["label"])), ",") for c, of in (("base_labels", F.col("base")), ("labels", F.col("places")))}
    return found.select("doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"), F.array_min("base.start").alias("first_word"),
                        F.array_max("base.start").alias("last_word"), *[c.alias(name) for name, c in labels.items()],
                        F.coalesce(F.array_max("places.score"), F.lit(0.0)).alias("score"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector on the 32 axes that tell most, in units of the standard deviation on each.

    Entries are first put on a grid of 1/64. ``deviation`` is n^2 times a vector's squared
    distance from the mean, an exact number that fails loudly where 64 bits can't hold it.
    """
    known = F.when(complete(F.col("embedding")), F.col("embedding"))
    grid = F.transform(known, lambda c: (F.floor(c.cast("double") * 64) + 1_000_000).cast("bigint"))
    vectors = _table(spark, folder, "embeddings").select("vec_id", grid.alias("x"))
    fitted = fit_whitening(vectors, "x", 32)
    if fitted is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    model, error = fitted
    n, sums = F.lit(model.n).cast("bigint"), F.array(*[F.lit(s).cast("bigint") for s in model.sums.tolist()])
    squares = F.zip_with("x", sums, lambda x, s: (n * x - s) * (n * x - s))
    whitened = vectors.filter(model.fits(F.col("x"))).select(
        "vec_id", F.aggregate(squares, F.lit(0).cast("bigint"), lambda a, b: a + b).alias("deviation"), model.apply(F.col("x"), spark).alias("on_axes"))
    explained = F.array(*[F.lit(v) for v in (model.variances / model.total).tolist()])
    return whitened.select("vec_id", "deviation", F.posexplode("on_axes").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), n.alias("n"), "deviation", "whitened", explained[F.col("k")].alias("explained"), F.lit(error).alias("identity_error"))
