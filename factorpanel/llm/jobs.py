"""Jobs that run each operator on the tables in a directory, using the default :mod:`settings`."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.llm import settings
from factorpanel.llm.boilerplate import remove_boilerplate
from factorpanel.llm.clustering import cluster_vectors
from factorpanel.llm.decontamination import find_leaks, mark_leaks, split_items
from factorpanel.llm.examples import held_out, sample_training_examples
from factorpanel.llm.mixing import mix_to_weights, word_count
from factorpanel.llm.near_duplicates import jaccard_join
from factorpanel.llm.quality_model import QualityModel, score_quality, train_quality
from factorpanel.llm.quality_rules import REPETITIVE, TOO_SHORT, run_cascade
from factorpanel.llm.resampling import rank_by_importance
from factorpanel.llm.saved_models import load_or_train
from factorpanel.llm.sentence_spans import remove_repeated_spans
from factorpanel.llm.sharding import assign_shards, text_size
from factorpanel.llm.token_counts import TOKENIZER, count_tokens
from factorpanel.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from factorpanel.llm.urls import build_index, apply_url_rules
from factorpanel.operators.keyed import join_null_safe
from factorpanel.runtime import create_small_dataframe, stage_as_parquet
from factorpanel.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of an input table such as ``documents`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def _load_training_examples(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return sample_training_examples(docs, labels, label_col)


def get_reference_sql(name: str) -> str:
    """Return the DuckDB query that reproduces the result of job ``name`` from the input tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist: str | None = None
) -> DataFrame:
    """Allow or block each page by its longest matching URL rule, falling back to the blocklist.

    ``blocklist`` is the path to a Parquet table of ``host, path, verdict`` that overrides the
    default blocklist.
    """
    rules, default_blocklist = (
        create_small_dataframe(spark, rows, settings.URL_RULE_SCHEMA)
        for rows in (settings.URL_RULES, settings.BLOCKED_SITES)
    )
    blocklist_index = build_index(
        spark.read.parquet(blocklist) if blocklist else default_blocklist
    )
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), build_index(rules), blocklist_index
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that already occurred in the same or an earlier document."""
    cleaned = remove_repeated_spans(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_sentences", "n_removed_words")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near duplicates."""
    members = jaccard_join(read_corpus_table(spark, data_dir, "documents")).members
    return members.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a toxicity classifier, score every document and report the offending sentences.

    The first run with a ``model_dir`` saves its model there. Later runs load it and read no labels.
    """
    model = load_or_train(
        spark,
        model_dir,
        ToxicityModel,
        lambda: train_toxicity(_load_training_examples(spark, data_dir, "toxic")),
    )
    scored = score_toxicity(read_corpus_table(spark, data_dir, "documents"), model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "offending"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules and report each document's verdict with the underlying counts.

    ``base_failed`` flags texts that are too short or too repetitive for any use.
    """
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = run_cascade(
        read_corpus_table(spark, data_dir, "documents"), report=count_cols
    )
    base_failed = TOO_SHORT.rejects(F.col) | REPETITIVE.rejects(F.col)
    return verdicts.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def texts_without_boilerplate(
    spark: SparkSession, data_dir: str, copies_once: bool = False
) -> DataFrame:
    """Remove boilerplate lines that occur in ten or more sources.

    With ``copies_once``, a text duplicated in full across sources does not become boilerplate.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    cleaned = remove_boilerplate(docs, copies_once=copies_once)
    return cleaned.select("doc_id", "text", "n_removed_lines")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of equal byte size, with a checksum for verifying the shards.

    Duplicate texts use the minimum of their metadata values so that they are co-located. ``law`` is
    the balancing metric. ``grown_shard`` is null because adding a shard would move every boundary.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    metadata_cols = ["lang", "n_chars", "source"]
    records = stage_as_parquet(
        docs.select(
            "doc_id",
            *metadata_cols,
            text_size().alias("size"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            F.xxhash64("text").alias("digest"),
        )
    )
    min_metadata = records.groupBy("digest").agg(
        *(F.min(name).alias(name) for name in metadata_cols)
    )
    sharded = assign_shards(
        stage_as_parquet(
            join_null_safe(records.drop(*metadata_cols), min_metadata, ["digest"])
        ),
        settings.shard_dimensions(),
        settings.SHARDS,
        size=F.col("size"),
        digest=F.col("digest"),
    )
    metric_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return sharded.selectExpr(
        "doc_id", "size", "text_crc32", metric_expr, "shard", "slot", grown_shard_expr
    )


def quality_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a quality classifier and score every document.

    The first run with a ``model_dir`` saves its model there. Later runs load it and read no labels.
    """
    model = load_or_train(
        spark,
        model_dir,
        QualityModel,
        lambda: train_quality(_load_training_examples(spark, data_dir, "quality")),
    )
    scored = score_quality(read_corpus_table(spark, data_dir, "documents"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each document with the benchmark test items that it contains."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = find_leaks(
        docs, split_items(read_corpus_table(spark, data_dir, "benchmark"))
    )
    return mark_leaks(docs, leaks).select("doc_id", "contaminated", "item_ids")


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized mix that follows the target weights, one row per document and epoch."""
    docs = read_corpus_table(spark, data_dir, "documents")
    hierarchy_cols = [settings.domain().alias("domain"), "lang", "source"]
    doc_sizes = stage_as_parquet(
        docs.select(
            "doc_id", *hierarchy_cols, F.zeroifnull(word_count()).alias("tokens")
        )
    )
    return mix_to_weights(doc_sizes, settings.MIX_WEIGHTS, tokens=F.col("tokens"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those too long for a 2,048-token context."""
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), tokenizer)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark, and rank the sampled 10%."""
    docs, target = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_by_importance(docs, target).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid embedding to the nearest of 40 centroids, and report cluster inertia."""
    return cluster_vectors(read_corpus_table(spark, data_dir, "embeddings")).report()


JOBS = (
    url_verdicts,
    texts_without_repeats,
    near_duplicate_groups,
    toxicity_scores,
    rule_verdicts,
    texts_without_boilerplate,
    shard_assignments,
    quality_scores,
    benchmark_leaks,
    training_mix,
    token_counts,
    resampled_documents,
    embedding_clusters,
)
