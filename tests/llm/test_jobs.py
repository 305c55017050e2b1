"""End-to-end tests for the jobs and the pipeline, run against input directories."""

from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from factorpanel.llm import jobs, settings
from factorpanel.runtime import map_concurrently, stage_as_parquet
from factorpanel.sources.tables import table_path
from tests.helpers import assert_same_table, read_input_table, sorted_rows, run_sql
from tests.llm.corpora import make_table

TABLES = ("documents", "pages", "labels", "benchmark")
CONTAMINATED_DOCS_SQL = """FROM docs
           WHERE EXISTS (FROM benchmark WHERE contains(lower(docs.text), lower(benchmark.text)))"""


@pytest.fixture
def sql(sample_dir):
    tables = {name: read_input_table(sample_dir, name) for name in TABLES}
    return lambda query, **extra_tables: run_sql(
        sample_dir, query, **tables | extra_tables
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.url_verdicts,
        jobs.near_duplicate_groups,
        jobs.rule_verdicts,
        jobs.texts_without_boilerplate,
        jobs.resampled_documents,
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, sql, job):
    assert_same_table(
        job(spark, sample_dir).toArrow(), sql(jobs.get_reference_sql(job.__name__))
    )


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")],
)
def test_predicts_held_out_labels(spark, sample_dir, sql, job, label):
    metrics_sql = f"""SELECT avg((predicted = {label})::INT), avg(predicted) FILTER ({label} = 1),
                        avg({label}) FILTER (predicted = 1)
                 FROM scores JOIN labels USING (doc_id) WHERE held_out"""
    [(accuracy, recall, precision)] = sorted_rows(
        sql(metrics_sql, scores=job(spark, sample_dir).toArrow())
    )
    assert accuracy > 0.95 and recall > 0.8 and precision > 0.7


def test_custom_blocklist_applies_when_no_rule_matches(spark, sample_dir, tmp_path):
    blocklist = [(tld, "", "block") for tld in ("com", "net", "org")]
    make_table(spark, blocklist, settings.URL_RULE_SCHEMA).write.parquet(
        str(tmp_path / "sites")
    )
    result = jobs.url_verdicts(spark, sample_dir, str(tmp_path / "sites"))
    verdicts = result.where("host LIKE '%.com'").select("rule", "verdict").distinct()
    assert dict(verdicts.collect()) == {
        None: "block",
        "com/de/": "block",
        "com/fr/": "allow",
    }


def test_flags_documents_containing_benchmark_items(spark, sample_dir, sql):
    marked = (
        jobs.benchmark_leaks(spark, sample_dir).where("contaminated").select("doc_id")
    )
    expected = sql(
        CONTAMINATED_DOCS_SQL, docs=read_input_table(sample_dir, "documents")
    ).select(["doc_id"])
    assert sorted_rows(marked) == sorted_rows(expected) != []


def test_later_duplicates_of_long_texts_are_emptied(spark, sample_dir, sql):
    duplicates_sql = """SELECT DISTINCT cleaned.text FROM documents JOIN cleaned USING (doc_id)
              WHERE n_chars > 1000
              QUALIFY doc_id > min(doc_id) OVER (PARTITION BY documents.text)"""
    cleaned = jobs.texts_without_repeats(spark, sample_dir).toArrow()
    assert sorted_rows(sql(duplicates_sql, cleaned=cleaned)) == [("",)]


def test_shards_are_balanced_and_checksums_match(spark, sample_dir):
    shards = jobs.shard_assignments(spark, sample_dir).toPandas()
    rows = shards.merge(read_input_table(sample_dir, "documents").to_pandas(), "right")
    assert list(rows.text_crc32) == [crc32(text.encode()) for text in rows.text]
    assert list(rows["size"]) == [len(text.encode()) + 1 for text in rows.text]
    sizes = rows.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(16)) and sizes.max() < 1.1 * sizes.min()
    assert rows.groupby("text").shard.nunique().max() == 1


def test_training_mix_matches_domain_weights(spark, sample_dir):
    tokens = (
        jobs.training_mix(spark, sample_dir).toPandas().groupby("domain").tokens.sum()
    )
    expected_shares = {"web": 0.4, "wikis": 0.2, "books": 0.3, "forums": 0.1}
    assert dict(tokens / tokens.sum()) == pytest.approx(expected_shares, abs=0.01)


def test_pipeline_stages_produce_expected_output(spark, sample_dir, sql):
    docs = jobs.read_corpus_table(spark, sample_dir, "documents")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_as_parquet(stage(spark, docs, sample_dir))
        outputs[name] = docs.toArrow()
        assert outputs[name].column_names[:5] == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
        ]

    retention_sql = "SELECT toxic, avg((doc_id IN (SELECT doc_id FROM docs))::INT) FROM labels GROUP BY 1"
    retention = dict(sorted_rows(sql(retention_sql, docs=outputs["toxicity"])))
    assert retention[0] > 0.99 and retention[1] < 0.15
    groups = sql(
        jobs.get_reference_sql("near_duplicate_groups"), documents=outputs["toxicity"]
    )
    ids = {name: table["doc_id"].to_pylist() for name, table in outputs.items()}
    assert sorted(ids["near_duplicates"]) == sorted(
        set(groups["component_id"].to_pylist())
    )
    leaks = set(
        sql(CONTAMINATED_DOCS_SQL, docs=outputs["near_duplicates"])[
            "doc_id"
        ].to_pylist()
    )
    assert (
        set(ids["decontamination"])
        == set(ids["near_duplicates"]) - leaks
        > set(ids["mixing"])
    )
    assert sorted(ids["sharding"]) == sorted(ids["mixing"])
    assert len(set(sorted_rows(outputs["sharding"].select(["shard", "slot"])))) == len(
        ids["mixing"]
    )


def test_stages_handle_edge_case_rows_and_pipeline_handles_empty_input(
    spark, odd_docs, no_docs, tmp_path
):
    tables = {
        "documents": no_docs,
        "labels": make_table(
            spark, [(4, 0), (6, 1), (None, None)], "doc_id long, toxic int"
        ),
        "benchmark": make_table(spark, [(None, None)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(table_path(tmp_path, name))
    with ThreadPoolExecutor() as pool:
        pipeline_future = pool.submit(corpus_pipeline.run, spark, str(tmp_path))
        stage_futures = [
            pool.submit(stage, spark, odd_docs, str(tmp_path))
            for _, stage in corpus_pipeline.STAGES
        ]
    assert pipeline_future.result().isEmpty()
    input_rows = set(sorted_rows(odd_docs.drop("shard", "slot")))
    for future in stage_futures:
        assert future.result().columns == odd_docs.columns
        assert (
            set()
            < set(sorted_rows(future.result().drop("shard", "slot")))
            <= input_rows
        )


def test_jobs_tolerate_invalid_utf8(spark, sample_dir, tmp_path):
    for name in TABLES:
        table = jobs.read_corpus_table(spark, sample_dir, name)
        # Deliberately corrupted: a lone lead byte and a byte that is never valid in UTF-8.
        corrupted_columns = {
            column: F.concat(column, F.lit(b" \xe2 \xff").cast("string"))
            for column in {"text", "url"}.intersection(table.columns)
        }
        table.withColumns(corrupted_columns).write.parquet(table_path(tmp_path, name))
    python_jobs = [
        jobs.texts_without_repeats,
        jobs.near_duplicate_groups,
        jobs.toxicity_scores,
        jobs.rule_verdicts,
        jobs.quality_scores,
        jobs.benchmark_leaks,
        jobs.url_verdicts,
        jobs.token_counts,
        jobs.resampled_documents,
    ]
    counts = map_concurrently(
        spark, lambda job: len(job(spark, str(tmp_path)).toArrow()), python_jobs
    )
    assert set(counts) == {
        read_input_table(sample_dir, name).num_rows for name in ("documents", "pages")
    }
