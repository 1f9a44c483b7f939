import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from forecourt.llm.kernels.cuckoo import CuckooFilter, FilterBank
from forecourt.llm.line_dedup import LineIndex, drop_frequent_lines
from forecourt.llm.scratch import ScratchDirectory
from tests.llm.corpus import (
    to_multiset,
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
)


def key_of(line):
    return lower(line.strip(" \t\n\x0b\x0c\r"))


def reference_line_dedup(rows, indexed_rows, min_docs):
    doc_counts = Counter(
        key
        for _, text in indexed_rows
        for key in set(map(key_of, (text or "").split("\n")))
        if key
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if doc_counts[key_of(line)] < min_docs]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def collect_results(cleaned_df):
    return to_multiset(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
    )


def make_multiline_rows(seed, n_rows):
    rng = random.Random(seed)

    def generate_line():
        template = rng.choice(
            ["{}", " {}\r", "{}\t", "É{}", "é{}", "\u00a0{}", "A{}", "a{}", " "]
        )
        return template.format(generate_text(rng, 1, 300))

    return [
        (1_000 * seed + i, "\n".join(generate_line() for _ in range(rng.randrange(25))))
        for i in range(n_rows)
    ]


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_line_dedup_matches_reference(request, session):
    rows = make_multiline_rows(1, 150) + make_edge_case_rows()
    docs = documents(request.getfixturevalue(session), rows)
    cleaned_df = drop_frequent_lines(docs, min_docs=3)
    assert cleaned_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert collect_results(cleaned_df) == to_multiset(
        reference_line_dedup(rows, rows, 3)
    )


def test_delete_reverts_insert_after_reload(spark, store):
    initial_rows = make_multiline_rows(2, 12)
    inserted_rows = make_multiline_rows(3, 300)
    docs = documents(spark, initial_rows)
    LineIndex.of(docs, min_docs=3).insert(documents(spark, inserted_rows)).save(store)
    loaded_index = LineIndex.load(store)
    assert collect_results(loaded_index.clean(docs)) == to_multiset(
        reference_line_dedup(initial_rows, initial_rows + inserted_rows, 3)
    )

    reverted_index = loaded_index.delete(documents(spark, inserted_rows))
    assert collect_results(reverted_index.clean(docs)) == to_multiset(
        reference_line_dedup(initial_rows, initial_rows, 3)
    )
    n_fingerprints = sum(
        np.count_nonzero(np.frombuffer(row.slots, np.uint16))
        for row in reverted_index.filters.collect()
    )
    assert n_fingerprints == reverted_index.counts.where("n_docs >= 3").count() > 0
    with pytest.raises(ValueError, match="does not hold"):
        reverted_index.delete(documents(spark, inserted_rows))


def test_small_updates_do_not_rewrite_base_layer(spark, store):
    rows = [*make_multiline_rows(4, 100), (1, "footer")]
    new_rows = [(2, "Footer\nnews"), (3, "footer")]
    LineIndex.of(documents(spark, rows), min_docs=3).save(store)
    initial_index = LineIndex.load(store)
    initial_index.insert(documents(spark, new_rows[:1])).insert(
        documents(spark, new_rows[1:])
    ).save(store)

    updated_index = LineIndex.load(store)
    base_layer, delta_layer = updated_index.layers
    assert (base_layer.folder, delta_layer.n_rows) == (
        initial_index.layers[0].folder,
        2,
    )
    assert collect_results(
        updated_index.clean(documents(spark, new_rows))
    ) == to_multiset([(2, "news", 2, 1), (3, "", 1, 1)])
    final_index = updated_index.delete(documents(spark, rows[-1:]))
    assert collect_results(
        final_index.clean(documents(spark, rows + new_rows))
    ) == to_multiset(reference_line_dedup(rows + new_rows, rows[:-1] + new_rows, 3))


def test_exact_counts_override_filter_false_positives(spark):
    docs = documents(spark, [(1, "same"), (2, "same")])
    index = LineIndex.of(docs, min_docs=2)
    higher_threshold_index = replace(index, min_docs=3)
    assert [row.text for row in higher_threshold_index.clean(docs).collect()] == [
        "same",
        "same",
    ]


def test_infrequent_lines_are_not_materialized(spark, monkeypatch):
    docs = documents(
        spark,
        [(doc_id, f"head {doc_id}\nfooter\ntail {doc_id}") for doc_id in range(100)],
    )
    index, row_counts = LineIndex.of(docs), []

    def table_spy(scratch, df, original_table=ScratchDirectory.table):
        row_counts.append((stored_df := original_table(scratch, df)).count())
        return stored_df

    monkeypatch.setattr(ScratchDirectory, "table", table_spy)
    assert {row.n_dropped for row in index.clean(docs).collect()} == {1}
    assert row_counts == [100]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n \n")]])
def test_handles_empty_and_blank_input(spark, rows):
    assert collect_results(
        drop_frequent_lines(documents(spark, rows), 1)
    ) == to_multiset(reference_line_dedup(rows, rows, 1))


def test_cuckoo_filter_removal_preserves_other_keys():
    retained_keys, removed_keys, unseen_keys = np.random.default_rng(1).integers(
        -(2**63), 2**63, (3, 30_000)
    )
    cuckoo = CuckooFilter.holding(retained_keys)
    assert cuckoo.insert(removed_keys)
    assert cuckoo.may_contain(removed_keys).all()
    cuckoo.remove(removed_keys)
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    assert cuckoo.may_contain(retained_keys).all()
    assert cuckoo.may_contain(np.append(removed_keys, unseen_keys)).mean() < 0.001
    assert not cuckoo.insert(np.append(removed_keys, unseen_keys))


def test_filter_bank_matches_individual_filters():
    keys = np.random.default_rng(2).integers(-(2**63), 2**63, 50_000)
    filters = {
        1: CuckooFilter.holding(keys[:3]),
        4: CuckooFilter.holding(keys[3:9_000]),
    }
    bank = FilterBank({shard: cuckoo.to_bytes() for shard, cuckoo in filters.items()})
    shards = np.arange(len(keys)) % 6
    expected = np.zeros(len(keys), bool)
    for shard, cuckoo in filters.items():
        expected |= (shards == shard) & cuckoo.may_contain(keys)
    assert expected.any() and (bank.may_contain(shards, keys) == expected).all()
    assert not FilterBank({}).may_contain(shards, keys).any()
