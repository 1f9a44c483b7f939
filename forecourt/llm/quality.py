"""Filter out low-quality documents with a cascade of rules, in pure Spark SQL.

Evaluation short-circuits at the first rule that rejects a document. Expected cost is lowest when rules run in
descending order of rejection rate per unit cost (Hellerstein and Stonebraker 1993); both are measured on a
sample. Rule order reduces runtime and never changes which documents are kept.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.draws import random_uniform
from forecourt.llm.rows import nest, unnest

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WORD_PATTERN = f"[^{_WHITESPACE_CHARS}]+"
_MIN_SECONDS = 1e-9
_TIMED_PASSES = 3


def _regex_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: F.regexp_count(text, F.lit(pattern))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it in ``body``. Spark would otherwise recompute it inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _count_word_chars(text: Column) -> Column:
    return F.length(text) - _regex_counter(f"[{_WHITESPACE_CHARS}]")(text)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))


def _count_duplicate_lines(text: Column) -> Column:
    return _let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _count_repeated_trigram_words(text: Column) -> Column:
    """Count the words covered by trigrams that occur more than once. Sorting makes duplicate trigrams adjacent."""

    def build_sorted_trigrams(words: Column) -> Column:
        n = F.greatest(F.size(words) - 2, F.lit(0))
        shifted = [
            F.slice(words, start, n).alias(name)
            for start, name in enumerate(("first", "second", "third"), 1)
        ]
        return F.sort_array(
            F.arrays_zip(
                *shifted, F.slice(F.sequence(F.lit(0), n), 1, n).alias("place")
            )
        )

    def count_covered_words(trigrams: Column) -> Column:
        def matches_previous(index: Column) -> Column:
            curr = F.get(trigrams, index)
            prev = F.get(trigrams, index - 1)
            return (
                (curr.third == prev.third)
                & (curr.second == prev.second)
                & (curr.first == prev.first)
            )

        def get_word_positions(index: Column) -> Column:
            return F.array(
                *(
                    F.get(trigrams, index - lag)["place"] + offset
                    for lag in (0, 1)
                    for offset in (0, 1, 2)
                )
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(0), F.size(trigrams)), matches_previous
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    return _let(
        _let(
            F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), build_sorted_trigrams
        ),
        count_covered_words,
    )


# Text metrics available to rules. Line counts exclude blank lines.
METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": _regex_counter(_WORD_PATTERN),
    "word_chars": _count_word_chars,
    "n_symbols": _regex_counter("[#*$%&|<>]"),
    "n_letterless_words": _regex_counter(
        rf"(?:^|[{_WHITESPACE_CHARS}])[^{_WHITESPACE_CHARS}\p{{L}}]++(?![^{_WHITESPACE_CHARS}])"
    ),
    "n_repeat_words": _count_repeated_trigram_words,
    "n_lines": lambda text: F.size(_non_blank_lines(text)),
    "n_dup_lines": _count_duplicate_lines,
    "n_bullet_lines": _regex_counter("(?:^|\n)[ \t]*[-*•] "),
    "n_cut_off_lines": _regex_counter(r"(?:\.\.\.|…)[ \t\r]*(?:\n|$)"),
}


class Rule(NamedTuple):
    """A quality rule. The ``rejects`` predicate receives the metrics named in ``measures``, in order."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]


class RuleProfile(NamedTuple):
    """A rule's rejection rate and runtime, measured on a sample."""

    rule: Rule
    rejected_share: float
    seconds: float


# Heuristics based on Rae et al. (2021), excluding the English-specific ones.
DEFAULT_RULES = (
    Rule("too_short", ("n_words",), lambda n_words: n_words < 50),
    Rule(
        "repeated_phrases",
        ("n_repeat_words", "n_words"),
        lambda n_repeated, n_words: 2 * n_repeated > n_words,
    ),
    Rule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda n_repeated, n_lines: 2 * n_repeated > n_lines,
    ),
    Rule(
        "many_symbols",
        ("n_symbols", "n_words"),
        lambda n_symbols, n_words: 10 * n_symbols > n_words,
    ),
    Rule(
        "odd_word_length",
        ("word_chars", "n_words"),
        lambda n_chars, n_words: ~F.try_divide(n_chars, n_words).between(3, 10),
    ),
    Rule(
        "few_letters",
        ("n_letterless_words", "n_words"),
        lambda n_non_alpha, n_words: 5 * n_non_alpha > n_words,
    ),
    Rule(
        "bullet_list",
        ("n_bullet_lines", "n_lines"),
        lambda n_bullets, n_lines: 10 * n_bullets > 9 * n_lines,
    ),
    Rule(
        "teasers",
        ("n_cut_off_lines", "n_lines"),
        lambda n_truncated, n_lines: 10 * n_truncated > 3 * n_lines,
    ),
)


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 500
) -> list[RuleProfile]:
    """Profile rules on at most ``sample_rows`` random documents and sort them by descending rejections per second.

    Rules are timed per row inside the task, which excludes planning and scheduling overhead. Only the fastest
    of several passes over each text is counted, which excludes warm-up and garbage collection pauses.
    """
    sample_df = docs.where(
        random_uniform("doc_id", "rule profile") < sample_rows / max(docs.count(), 1)
    )
    texts_df = (
        sample_df.select(F.coalesce("text", F.lit("")).alias("text"))
        .limit(sample_rows)
        .repartition(4)
    )
    timings = texts_df.select(*map(_time_rule, rules)).collect()
    profiles = []
    for index, rule in enumerate(rules):
        rejection_rate = sum(bool(row[index].rejects) for row in timings) / max(
            len(timings), 1
        )
        seconds = sum(row[index].nanoseconds for row in timings) / 1e9
        profiles.append(RuleProfile(rule, rejection_rate, max(seconds, _MIN_SECONDS)))
    return sorted(
        profiles,
        key=lambda profile: (
            -profile.rejected_share / profile.seconds,
            profile.seconds,
        ),
    )


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Add ``rejected_by`` (the first failed rule, or null) and the ``METRICS`` named in ``report``.

    Reported metrics are computed for every document; the others only when a document reaches a rule that uses them.
    If a document fails several rules, the profiled rule order determines which one is named.

    Null text is treated as empty, and long texts are not truncated. A null rule result counts as a pass. Duplicate
    rows are kept, other columns pass through unless a result overwrites them, and empty input returns no rows.
    """
    nested_df = nest(docs, text=F.coalesce("text", F.lit("")))
    metrics_df = (
        nested_df.withColumns({name: _compute_metric(name) for name in report})
        if report
        else nested_df
    )
    reported_metrics = {name: F.col(name) for name in report}
    failed_rule = _first_failed_rule(
        [profile.rule for profile in profile_rules(docs, rules)], reported_metrics
    )
    return unnest(metrics_df, **reported_metrics, rejected_by=failed_rule)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    evaluated_df = evaluate_quality(
        nest(docs, doc_id=F.col("doc_id"), text=F.col("text")), rules
    )
    return unnest(evaluated_df.where(F.col("rejected_by").isNull()))


def _first_failed_rule(rules: Sequence[Rule], metrics: dict[str, Column]) -> Column:
    """Return the name of the first failed rule. Each metric is computed on first use and reused by later rules."""
    if not rules:
        return F.lit(None).cast("string")
    rule, *remaining_rules = rules
    if missing_metric := next(
        (name for name in rule.measures if name not in metrics), None
    ):
        return _let(
            _compute_metric(missing_metric),
            lambda value: _first_failed_rule(rules, metrics | {missing_metric: value}),
        )
    return F.when(
        rule.rejects(*(metrics[name] for name in rule.measures)), rule.name
    ).otherwise(_first_failed_rule(remaining_rules, metrics))


def _time_rule(rule: Rule) -> Column:
    """Time a rule on each row's text, returning the fastest pass as a struct of ``nanoseconds`` and ``rejects``."""

    def read_nano_time(name: str) -> Column:
        return (
            F.java_method(F.lit("java.lang.System"), F.lit("nanoTime"))
            .cast("long")
            .alias(name)
        )

    def run_timed_pass(text: Column) -> Column:
        is_rejected = rule.rejects(
            *(METRICS[name](text).cast("long") for name in rule.measures)
        )
        return F.struct(
            read_nano_time("began"),
            is_rejected.alias("rejects"),
            read_nano_time("ended"),
        )

    def compute_elapsed(timing: Column) -> Column:
        return F.struct(
            (timing.ended - timing.began).alias("nanoseconds"),
            timing.rejects.alias("rejects"),
        )

    return F.array_min(
        F.transform(
            F.transform(F.array_repeat("text", _TIMED_PASSES), run_timed_pass),
            compute_elapsed,
        )
    )


def _compute_metric(name: str) -> Column:
    return METRICS[name](F.col("text")).cast("long")
