"""Cluster near-duplicate documents with an exact Jaccard self-join on their word shingle sets.

Documents with identical sets are first deduplicated to one representative. :mod:`partenum`
generates candidates among those, and :mod:`verification` compares their full sets. Shingles are
compared by 64-bit hashes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.frames import alias_columns, apply_text_udf, row_key
from factorpanel.llm.key_lists import bloom_semi_join, bloom_anti_join
from factorpanel.llm.partenum import (
    SignatureScheme,
    find_candidate_groups,
    shingle_set_summary,
)
from factorpanel.llm.verification import BLOCK_SHINGLES, find_verified_edges
from factorpanel.operators.keyed import join_null_safe
from factorpanel.runtime import stage_as_parquet


class JaccardJoinResult(NamedTuple):
    """The result of :func:`jaccard_join`.

    ``members`` has one row per ``doc_id``, with its ``n_shingles``, ``representative_id`` (the
    minimum id with an identical set), ``component_id`` (the minimum id in its connected component),
    text ``digest`` and input row count ``n_rows``. ``links`` holds the edges between
    representatives: ``doc_id``, a smaller ``other_id``, and their ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def _summarise_documents(rows: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return one row per id with its shingle set summary and ``representative_id``."""
    summaries = rows.select(
        "doc_id", "digest", shingle_set_summary(scheme).alias("set")
    )
    documents = stage_as_parquet(
        summaries.groupBy("doc_id")
        .agg(
            F.min(F.struct("digest", "set")).alias("least"),
            F.count("*").alias("n_rows"),
        )
        .select("doc_id", "n_rows", "least.digest", "least.set.*")
    )
    duplicate_sets = (
        documents.filter("n_shingles > 0")
        .groupBy("content")
        .agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return stage_as_parquet(
        join_null_safe(documents, duplicate_sets, ["content"], "left")
        .withColumn("representative_id", F.coalesce("least_id", "doc_id"))
        .drop("content", "least_id", "copies")
    )


def _select_one_row_per_document(
    rows: DataFrame, documents: DataFrame, condition: Column
) -> DataFrame:
    """Return one row per document matching ``condition``, plus all rows with a null id."""
    has_duplicates = F.col("n_rows") > 1
    duplicate_rows = bloom_semi_join(
        rows, documents.filter(condition & has_duplicates).select(*row_key())
    )
    unique_rows = bloom_anti_join(
        rows, documents.filter(~condition | has_duplicates).select("doc_id")
    )
    return unique_rows.unionByName(duplicate_rows.dropDuplicates(["doc_id"]))


def _shingle_set(scheme: SignatureScheme) -> Column:
    def to_shingle_lists(texts: pa.Array) -> pa.Array:
        shingles, offsets = scheme.shingle_sets(texts)
        return pa.LargeListArray.from_arrays(offsets, shingles.view(np.int64))

    return apply_text_udf(to_shingle_lists, "array<long>", "text")


def jaccard_join(
    docs: DataFrame,
    scheme: SignatureScheme = SignatureScheme(),
    every_link: bool = False,
    block_shingles: int = BLOCK_SHINGLES,
) -> JaccardJoinResult:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``scheme.percent``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a
    shingle yields one shingle. A null or blank text has an empty set and matches nothing. Very long
    texts are processed in pieces, and all their shingles count.

    The connected components are always exact. By default, only enough edges to connect them are
    returned. With ``every_link``, all similar pairs of distinct sets are returned, which is
    quadratic in the size of a cluster.

    Rows with a null id are excluded. Rows that share an id are treated as one document, using the
    text with the smallest digest.
    """
    if not (
        scheme.words > 0
        and 0 < scheme.percent <= 100
        and 0 <= scheme.left_out < scheme.parts
    ):
        raise ValueError(f"not a usable scheme: {scheme}")
    rows = docs.select(*alias_columns(row_key()), "text").filter("doc_id IS NOT NULL")
    documents = _summarise_documents(rows, scheme)
    is_representative = F.col("doc_id") == F.col("representative_id")
    texts = _select_one_row_per_document(rows, documents, is_representative)
    candidate_groups = find_candidate_groups(
        texts, documents.filter(is_representative), scheme
    )
    candidates = stage_as_parquet(
        candidate_groups.join(
            documents.select("doc_id", "digest", "n_shingles"), "doc_id"
        )
    )
    shingle_sets = stage_as_parquet(
        bloom_semi_join(rows, candidates.select(*row_key()))
        .dropDuplicates(["doc_id"])
        .join(candidates.drop("digest"), "doc_id")
        .select(
            "doc_id", "n_shingles", "circles", _shingle_set(scheme).alias("shingles")
        )
        .withColumn("doc_id", F.col("doc_id").cast("long"))
    )
    edges, components = find_verified_edges(
        shingle_sets, scheme.percent, every_link, block_shingles
    )
    members = documents.join(
        components, F.col("representative_id") == F.col("node"), "left"
    )
    component_id = F.coalesce("component", "representative_id").alias("component_id")
    return JaccardJoinResult(
        members.select(
            "doc_id",
            "n_shingles",
            component_id,
            "representative_id",
            "digest",
            "n_rows",
        ),
        edges,
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: SignatureScheme = SignatureScheme()
) -> DataFrame:
    """Keep one unmodified row per connected component, from the document with the minimum id.

    Rows with a null id or no words are not considered near duplicates and are retained.
    """
    members = jaccard_join(docs, scheme).members
    rows = docs.select(*alias_columns(row_key()), F.struct("*").alias("row"))
    return _select_one_row_per_document(
        rows, members, F.col("doc_id") == F.col("component_id")
    ).select("row.*")
