"""Sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.runtime import stage_as_parquet

# Maximum number of labelled documents used to train a classifier.
MAX_EXAMPLES = 30_000
NUM_FOLDS = 5


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% evaluation holdout; false for null ids."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS, F.lit(0))


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``text, label`` for up to ``max_examples`` documents, sampled by id hash.

    Excludes :func:`held_out` documents, labels other than 0 and 1, and documents with a null id or
    text. Examples are deduplicated by text, and conflicting labels resolve to 1.
    """
    sampled_labels = (
        labels.filter(F.col(label_col).isin(0, 1) & ~held_out())
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    text = F.make_valid_utf8("text").alias("text")
    return stage_as_parquet(labelled.groupBy(text).agg(F.max("label").alias("label")))
