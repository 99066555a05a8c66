import re
from pathlib import Path

import pytest

import corpus_pipeline
from clicksieve.llm.memory import release_finished_jobs
from tests.llm.corpus import make_docs


def get_resident_memory_mb() -> int:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        >> 10
    )


def test_returns_fragmented_free_memory_to_os(spark):
    release_finished_jobs(spark)
    live_blocks = [bytes([n % 256]) * 50_000 for n in range(4000)][19::20]
    rss_before_mb = get_resident_memory_mb()
    release_finished_jobs(spark)
    assert get_resident_memory_mb() < rss_before_mb - 100 and len(live_blocks) == 200


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_starts_by_releasing_memory(
    spark, tmp_path, monkeypatch, name, stage
):
    def fake_release(_spark):
        raise InterruptedError(name)

    monkeypatch.setattr(corpus_pipeline, "release_finished_jobs", fake_release)
    with pytest.raises(InterruptedError, match=name):
        stage(spark, make_docs(spark, [(1, "text")]), str(tmp_path))
