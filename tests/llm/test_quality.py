import random
import re
from collections import Counter

from pyspark.sql import functions as F

from forecourt.llm import quality
from forecourt.llm.jobs import quality_verdicts
from forecourt.llm.quality import (
    DEFAULT_RULES,
    Rule,
    RuleProfile,
    drop_low_quality,
    evaluate_quality,
    profile_rules,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letterless_words",
]


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    n_letterless = sum(not any(map(str.isalpha, word)) for word in words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        n_letterless,
    )


def test_metrics_match_reference(spark):
    rng = random.Random(2)
    parts = ["a ", "b ", "A\t", "\n", "\n", " ", "#", "é ", "\r", "😀 ", "7 "]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=doc_id))) for doc_id in range(120)
    ] + make_edge_case_rows()
    result_df = evaluate_quality(
        documents(spark, rows).withColumn("n_words", F.lit("replaced")),
        report=METRIC_COLUMNS,
    )
    assert to_multiset(
        result_df.select("doc_id", *METRIC_COLUMNS).collect()
    ) == to_multiset((doc_id, *reference_metrics(text)) for doc_id, text in rows)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    rng = random.Random(3)

    def generate_lines(template):
        return "\n".join(template.format(generate_text(rng, 20)) for _ in range(6))

    # Synthetic texts, keyed by the single rule each one violates (None for valid text).
    texts_by_rule = {
        None: generate_lines("{}."),
        "too_short": generate_text(rng, 49),
        "repeated_phrases": "buy this today " * 30,
        "repeated_lines": "\n".join(rng.choices([f"menu{i}" for i in range(20)], k=70)),
        "many_symbols": generate_text(rng, 80).replace(" ", "# "),
        "odd_word_length": generate_text(rng, 80).replace("x", "x" * 12),
        "few_letters": generate_text(rng, 50)
        + "".join(f" {number}" for number in range(1_000, 1_030)),
        "bullet_list": generate_lines("- {}"),
        "teasers": generate_lines("{}..."),
    }
    result_df = evaluate_quality(
        documents(spark, list(enumerate(texts_by_rule.values())))
    )
    assert dict(result_df.select("rejected_by", "text").collect()) == texts_by_rule


def test_passing_rows_are_unchanged(spark):
    docs = documents(spark, make_edge_case_rows()).withColumn("rejected_by", F.lit(5))
    expected = [row for row in docs.collect() if (row.text or "").startswith("w")]
    assert to_multiset(drop_low_quality(docs).collect()) == to_multiset(expected)


def test_rules_are_ordered_by_rejections_per_second(spark):
    noop_rule = Rule("never", ("n_words",), lambda n_words: n_words < 0)
    profiles = profile_rules(
        documents(spark, make_edge_case_rows()), [noop_rule, *DEFAULT_RULES[:2]]
    )
    rejections_per_second = [
        profile.rejected_share / profile.seconds for profile in profiles
    ]
    assert rejections_per_second == sorted(rejections_per_second, reverse=True)
    rejected_fractions = {
        profile.rule.name: profile.rejected_share for profile in profiles
    }
    assert rejected_fractions == {
        "too_short": 7 / 15,
        "repeated_phrases": 2 / 15,
        "never": 0,
    }


def test_cheaper_rule_runs_first_when_selectivity_is_equal(spark):
    rng = random.Random(4)
    docs = documents(
        spark, [(doc_id, generate_text(rng, 400)) for doc_id in range(200)]
    )
    cheap_rule, expensive_rule = (
        Rule(name, (name,), lambda count: count >= 0)
        for name in ("n_lines", "n_repeat_words")
    )
    for rules in ([cheap_rule, expensive_rule], [expensive_rule, cheap_rule]):
        first, second = profile_rules(docs, rules)
        assert (first.rule, first.rejected_share, second.rejected_share) == (
            cheap_rule,
            1,
            1,
        )
        assert 3 * first.seconds < second.seconds


def test_evaluation_short_circuits_after_first_rejection(spark, monkeypatch):
    rules = [
        DEFAULT_RULES[0],
        Rule("unreachable", ("n_words",), lambda n_words: 1 / (n_words - 2) > 1),
    ]
    monkeypatch.setattr(
        quality,
        "profile_rules",
        lambda _, input_rules: [RuleProfile(rule, 1, 1) for rule in input_rules],
    )
    assert (
        evaluate_quality(documents(spark, [(1, "two words")]), rules)
        .first()
        .rejected_by
        == "too_short"
    )


def test_handles_empty_input(spark):
    assert drop_low_quality(documents(spark, [])).count() == 0


def test_verdicts_match_quality_labels(spark, medium_dir):
    verdicts_df = quality_verdicts(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        verdicts_df.where("n_words >= 50")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.05
