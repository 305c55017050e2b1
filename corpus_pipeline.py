"""Turn raw documents into a sharded training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory containing the ``labels`` and ``benchmark`` tables. All stages preserve
their input columns, and the last adds ``shard`` and ``slot``. Empty input produces empty output.
Long texts are never truncated: every stage processes the full text and keeps or drops it whole.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.llm import settings
from factorpanel.llm.decontamination import drop_leaks, find_leaks, split_items
from factorpanel.llm.examples import sample_training_examples
from factorpanel.llm.jobs import read_corpus_table
from factorpanel.llm.mixing import mix_to_weights
from factorpanel.llm.near_duplicates import drop_near_duplicates
from factorpanel.llm.sharding import assign_shards, write_shards
from factorpanel.llm.toxicity import drop_toxic, train_toxicity
from factorpanel.session import build_session
from factorpanel.sinks.workspace import Workspace
from factorpanel.sources.tables import fingerprint, table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop the documents it flags.

    Each row is scored only on its full text, regardless of length, so duplicate rows get the same
    result. Null and empty texts score 0 and are kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    return drop_toxic(
        docs, train_toxicity(sample_training_examples(docs, labels, "toxic"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster.

    Duplicate rows are collapsed into one. Rows with no ID or no words are not clustered and are
    kept. Long texts are compared using all their shingles.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark test item anywhere in their text, regardless of length.

    Duplicate rows are kept or dropped together. Null and empty texts are kept.
    """
    benchmark_items = split_items(read_corpus_table(spark, sf_dir, "benchmark"))
    return drop_leaks(docs, find_leaks(docs, benchmark_items))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match the target weights.

    A document appears once per epoch in which it is sampled. A null language or source forms its
    own stratum, and a null source is treated as web text. Texts are weighted by their full word
    count, which is zero if null or empty. Duplicate rows each count and are sampled together.
    """
    strata_cols = [settings.domain().alias("domain"), "lang", "source"]
    stratified_df = docs.select(
        "doc_id", "text", *strata_cols, F.struct("*").alias("row")
    )
    return mix_to_weights(stratified_df, settings.MIX_WEIGHTS).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique ``(shard, slot)`` to every row, including duplicates and rows with nulls.

    Existing ``shard`` and ``slot`` columns are overwritten. An empty text occupies one byte, and
    long texts are not truncated.
    """
    return assign_shards(docs, settings.shard_dimensions(), settings.SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet.

    Outputs are stored by stage name in ``out_dir``, which defaults to a new directory in shared
    storage. A rerun with the same directory resumes at the first stage that is incomplete or whose
    input files, weights or shard count have changed. Use a new directory after code changes.
    """

    def fingerprint_table(table: str) -> str:
        return fingerprint(spark, [table_path(sf_dir, table)])

    stage_dependencies = {
        "toxicity": fingerprint_table("labels"),
        "decontamination": fingerprint_table("benchmark"),
        "mixing": (settings.DOMAINS, settings.MIX_WEIGHTS),
        "sharding": settings.SHARDS,
    }
    workspace = Workspace(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    lineage = fingerprint_table("documents")
    for name, stage_fn in STAGES:
        lineage += f", {name} {stage_dependencies.get(name, '')}"
        docs = workspace.table(name).ensure(
            lineage, partial(stage_fn, spark, docs, sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("shard_dir", help="a new folder for the shards")
    parser.add_argument(
        "--out-dir", help="where to keep the stages, so that a rerun can resume"
    )
    options = parser.parse_args()
    write_shards(
        run(build_session(), options.data_dir, options.out_dir), options.shard_dir
    )
