"""Tests for which stages are recomputed when the pipeline is rerun."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from factorpanel.llm import settings
from factorpanel.sources.tables import table_path
from tests.helpers import sorted_rows

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_input_table(data_dir, name: str, n_rows: int) -> None:
    pq.write_table(pa.table({"doc_id": range(n_rows)}), table_path(data_dir, name))


@pytest.fixture
def stages_run(spark, tmp_path, monkeypatch):
    """Provide a pipeline runner that returns the executed stage names. Each stub stage drops one row."""
    for table in ("documents", "labels", "benchmark"):
        write_input_table(tmp_path, table, len(STAGE_NAMES) + 1)

    def run_pipeline(failing_stage: str | None = None) -> list[str]:
        executed_stages = []

        def make_stub_stage(name: str):
            def run_stage(spark, docs, sf_dir):
                executed_stages.append(name)
                dropped_id = (
                    F.raise_error("stopped")
                    if name == failing_stage
                    else STAGE_NAMES.index(name)
                )
                return docs.filter(F.col("doc_id") != dropped_id)

            return name, run_stage

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [make_stub_stage(name) for name in STAGE_NAMES]
        )
        result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
        assert min(sorted_rows(result)) == (len(STAGE_NAMES),)
        return executed_stages

    return run_pipeline


def test_resumes_from_failed_stage(stages_run):
    with pytest.raises(PySparkException, match="stopped"):
        stages_run(failing_stage="decontamination")
    assert stages_run() == ["decontamination", "mixing", "sharding"]
    assert stages_run() == []


def test_setting_or_input_change_reruns_affected_and_downstream_stages(
    stages_run, tmp_path, monkeypatch
):
    assert stages_run() == STAGE_NAMES
    monkeypatch.setattr(settings, "SHARDS", 3)
    assert stages_run() == ["sharding"]
    monkeypatch.setattr(settings, "MIX_WEIGHTS", {"lang": {}})
    assert stages_run() == ["mixing", "sharding"]
    write_input_table(tmp_path, "benchmark", 20)
    assert stages_run() == ["decontamination", "mixing", "sharding"]
    for table in ("labels", "documents"):
        write_input_table(tmp_path, table, 20)
        assert stages_run() == STAGE_NAMES
