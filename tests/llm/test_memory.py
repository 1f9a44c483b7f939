"""What the tasks that read texts hold at a time, and what they leave in a worker. All texts are made up."""

import random
from types import SimpleNamespace

import pyarrow as pa
import pytest

from forecourt.llm import blocks, line_dedup, packing, scratch
from forecourt.llm.jaccard import group_near_duplicates
from forecourt.llm.kernels.buffers import with_memory_release, text_blocks
from forecourt.llm.kernels.words import encode_words
from tests.llm.corpus import documents, generate_text


def cut_blocks(docs):
    with scratch.ScratchDirectory(docs.sparkSession) as folder:
        blocks.Blocks.cut(
            folder, docs, encode_words, blocks.BLOCK_BYTES, doc_id=docs.doc_id
        )


@pytest.mark.parametrize(
    ("module", "job"),
    [
        (blocks, cut_blocks),
        (line_dedup, line_dedup.drop_frequent_lines),
        (packing, packing.pack_documents),
    ],
)
def test_texts_reach_python_in_small_batches(spark, monkeypatch, module, job):
    n_rows = spark.sparkContext.accumulator(0)
    n_large = spark.sparkContext.accumulator(0)

    def watched(batches, n_bytes):
        def counted(batch):
            n_rows.add(batch.num_rows)
            n_large.add(int(batch.nbytes > 2 * 2**20))
            return batch

        return text_blocks(map(counted, batches), n_bytes)

    monkeypatch.setattr(module, "text_blocks", watched)
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    job(
        spark.range(0, 600, 1, 1).selectExpr(
            "id AS doc_id", "repeat(id || ' word ', 1000) AS text"
        )
    )
    assert n_rows.value >= 600 and n_large.value == 0
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_near_copies_are_found_however_their_rows_are_batched(spark, monkeypatch):
    monkeypatch.setattr(scratch, "ARROW_BATCH_BYTES", 2_000)
    rng = random.Random(3)
    bodies = [generate_text(rng, 120) for _ in range(10)]
    docs = documents(
        spark, [(number, f"{bodies[number % 10]} end{number}") for number in range(40)]
    )
    groups = group_near_duplicates(docs).select("doc_id", "component_id")
    assert dict(groups.collect()) == {number: number % 10 for number in range(40)}


def test_a_task_hands_memory_back_after_its_last_batch(monkeypatch):
    events = []
    for pool in ("default_memory_pool", "system_memory_pool"):
        monkeypatch.setattr(
            pa,
            pool,
            lambda: SimpleNamespace(release_unused=lambda: events.append("released")),
        )
    for batch in with_memory_release(iter)(["first", "last"]):
        events.append(batch)
    assert events == ["first", "last", "released", "released"]
