import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecourt.llm.jobs import language_model_scores
from forecourt.llm.language_model import score_documents
from tests.llm.corpus import (
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
    split_words,
)

START, END = 0, 1


class KneserNey:
    """Recursive, dictionary-based reference implementation of interpolated Kneser-Ney smoothing."""

    def __init__(self, texts, order, discount=0.75):
        self.order, self.discount = order, discount
        level_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.counts = Counter()
        self.totals = Counter()
        self.followers = Counter()
        for _ in range(order):
            self.counts.update(level_counts)
            level_counts = Counter(ngram[1:] for ngram in level_counts)
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.followers[ngram[:-1]] += 1

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_words(lower(text or "")) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (self.followers[()] + 1)
        history = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if not self.totals[history]:
            return lower_order_prob
        discounted_mass = self.discount * self.followers[history]
        return (
            max(self.counts[ngram] - self.discount, 0)
            + discounted_mass * lower_order_prob
        ) / self.totals[history]


@pytest.mark.parametrize(
    ("session", "order"),
    [("spark", 2), ("spark", 3), ("spark", 4), ("relaying_spark", 3)],
)
def test_scores_match_reference_model(request, session, order):
    spark = request.getfixturevalue(session)
    rng = random.Random(order)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(300), 200)) for doc_id in range(80)
    ] + make_edge_case_rows()
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 3]
    model = KneserNey(train_texts, order)
    counts = Counter(ngram[-1] for text in train_texts for ngram in model.grams(text))

    def build_expected_row(doc_id, text):
        token_counts = [counts[ngram[-1]] for ngram in model.grams(text)]
        unigram_score = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        score = sum(math.log10(model.probability(ngram)) for ngram in model.grams(text))
        return (
            doc_id,
            bool(doc_id and doc_id % 3),
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            unigram_score,
            score,
        )

    def sort_results(results):
        return sorted(results, key=lambda row: (str(row[0]), row[2]))

    scored = score_documents(
        documents(spark, rows), F.col("doc_id") % 3 != 0, order, block_bytes=20_000
    ).collect()
    for actual, expected in zip(
        sort_results(scored),
        sort_results(build_expected_row(*row) for row in rows),
        strict=True,
    ):
        assert tuple(actual) == pytest.approx(expected)


def test_reference_model_probabilities_sum_to_one():
    model = KneserNey(["a b a c", "b b c", ""], 3)
    for history in [(START, START), ("a", "b"), ("c", "a"), ("new", "new")]:
        assert sum(
            model.probability((*history, word)) for word in ["a", "b", "c", END, "new"]
        ) == pytest.approx(1)


def test_scores_are_zero_without_training_rows(spark):
    scored = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(False)
    ).collect()
    assert {
        (row.n_known, row.train_tokens, row.unigram_score, row.score) for row in scored
    } == {(0, 0, 0, 0)}


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, []), F.lit(True)).count() == 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out_df = language_model_scores(spark, medium_dir).where("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
