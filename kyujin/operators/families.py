"""Job families of adverts whose titles the taxonomy doesn't know, learned from those it knows.

A multinomial regression over hashed runs of two and three characters, which need no word
boundaries and so suit Japanese text. Examples are weighed so that a common family gains nothing
from being common.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAMILY, TEXT = "job_family_group", "advert_text"
RUNS = (2, 3)


def bounded_examples(known: DataFrame, most: int, *key: str) -> DataFrame:
    """All known rows, or about ``most`` of them, taken by a hash of their key."""
    return share_of_examples(known, known.count(), most, *key)


def share_of_examples(known: DataFrame, total: int, most: int, *key: str) -> DataFrame:
    """``bounded_examples`` of rows whose number is known."""
    share = most / max(1, total)
    return known if share >= 1 else known.filter(F.pmod(F.xxhash64(*key), F.lit(1 << 20)) < int(share * (1 << 20)))


def learn_families(known: DataFrame, features: int = 1 << 14, most: int = 200_000) -> PipelineModel | None:
    """Fit on ``known`` (posting_id, advert_text, job_family_group); None if it is empty.

    At most about ``most`` examples are used. Text is expected in comparison form.
    """
    examples = bounded_examples(known, most, "posting_id")
    families = examples.groupBy(FAMILY).count().withColumnRenamed("count", "n")
    if families.isEmpty():
        return None
    weighed = examples.join(F.broadcast(families), FAMILY).withColumn("weight", 1 / F.col("n")).drop("n")  # a row for each family
    total = families.count()
    weighed = weighed.withColumn("weight", F.col("weight") * examples.count() / total)
    grams = [s for n in RUNS for s in (NGram(n=n, inputCol="characters", outputCol=f"runs{n}"),
                                       HashingTF(binary=True, numFeatures=features, inputCol=f"runs{n}", outputCol=f"hashed{n}"))]
    steps = [SQLTransformer(statement=f"SELECT *, split({TEXT}, '') AS characters FROM __THIS__"), *grams,
             VectorAssembler(inputCols=[f"hashed{n}" for n in RUNS], outputCol="features")]
    names = StringIndexer(inputCol=FAMILY, outputCol="label", stringOrderType="alphabetAsc").fit(families)
    learned = Pipeline(stages=[*steps, LogisticRegression(family="multinomial", weightCol="weight", regParam=1e-3, standardization=False, maxIter=40)]).fit(
        names.transform(weighed))
    return PipelineModel(stages=[*learned.stages, IndexToString(inputCol="prediction", outputCol=FAMILY, labels=names.labels)])


def assign_families(model: PipelineModel, adverts: DataFrame) -> DataFrame:
    """Add job_family_group and confidence, the probability that the model gives it."""
    kept = [c for c in adverts.columns if c != FAMILY]
    return model.transform(adverts.select(*kept)).select(*kept, FAMILY, F.array_max(vector_to_array("probability")).alias("confidence"))
