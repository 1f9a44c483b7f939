"""Detect the licenses that a document names or quotes, using prioritized signature rules in pure Spark SQL.

Signatures are regular expressions over a text's lowercased words, joined by single spaces, so line breaks,
comment markers and punctuation are ignored. Each signature marks a keyword, as in ``<mit> license``, and is evaluated
only in a context window around that keyword. Most documents contain no keyword and skip signature matching entirely.

A detection contained in another is suppressed, so 'lesser general public license' does not also count as the
GPL. When detections partially overlap, the one with the lower-priority signature is suppressed.
"""

import json
import re
import string
import tomllib
from collections import defaultdict
from collections.abc import Sequence
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.rows import nest, unnest

# Number of words on each side of the keyword in a signature's context window.
CONTEXT_WORDS = 20

# Detection confidence per evidence type, in priority order. A denial has no license label.
CONFIDENCE_BY_EVIDENCE = {
    "denial": 0.0,
    "tag": 1.0,
    "text": 0.95,
    "notice": 0.9,
    "link": 0.8,
    "name": 0.6,
    "hint": 0.3,
}

# License terms that usually exclude a text from commercial training data.
RESTRICTIVE_TERMS = (
    "non-commercial",
    "no-derivatives",
    "use-restricted",
    "proprietary",
)

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_KEYWORD_PATTERN = re.compile(r"<([^<>()?=! ]+)>")
_SIGNATURES_SCHEMA = "array<struct<label: string, terms: string, evidence: string, confidence: double, pattern: string>>"


class Signature(NamedTuple):
    """A ``pattern`` that identifies the license ``label``. Without a label, it only suppresses overlapping matches."""

    label: str | None
    terms: str | None
    evidence: str
    confidence: float
    pattern: str

    @property
    def keywords(self) -> list[str]:
        """The keywords marked in the pattern. ``<gpl|gplv3>`` marks two alternatives."""
        markers = _KEYWORD_PATTERN.findall(self.pattern)
        if len(markers) != 1:
            raise ValueError(
                f"a pattern must mark exactly one place as its <keyword>: {self.pattern}"
            )
        return markers[0].split("|")

    @property
    def regex(self) -> str:
        """The whole-word regex for a context window in which one keyword occurrence is in angle brackets."""
        grouped_pattern = _KEYWORD_PATTERN.sub(r"<(?:\1)>", self.pattern)
        return f"(?<![^ ])(?:{grouped_pattern})(?![^ ])"


def read_signatures(
    path: Path = Path(__file__).with_name("license_signatures.toml"),
) -> list[Signature]:
    """Read signatures from a rule file in priority order: by evidence type, then by position in the file."""
    rules = tomllib.loads(path.read_text(encoding="utf-8"))
    return [
        Signature(
            *((None, None) if evidence == "denial" else (label, entry["terms"])),
            evidence,
            confidence,
            string.Template(pattern).substitute(rules["phrases"]),
        )
        for evidence, confidence in CONFIDENCE_BY_EVIDENCE.items()
        for label, entry in rules["licenses"].items()
        for pattern in entry.get(evidence, ())
    ]


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Add ``n_words``, ``detections``, and the derived ``licenses``, ``license_terms`` and ``license_score`` columns.

    A word is a run of ASCII letters, digits and non-ASCII characters. Each detection has ``start`` and ``end``
    word offsets (zero-based, end exclusive), an ``is_suppressed`` flag and its ``signature``. Detections are sorted
    by start, descending length and priority, which also breaks ties between identical spans. Licenses and terms
    are the sorted distinct values from unsuppressed detections, and the score is their maximum confidence,
    or 0 if there are none. ``signatures`` are in priority order and default to ``read_signatures()``.

    A null text is treated as empty, and long texts are not truncated. Duplicate rows are kept. Other columns pass
    through, nulls included, unless an output column overwrites them. Empty input returns an empty result.
    """
    signatures = signatures or read_signatures()
    keywords = sorted(
        {keyword for signature in signatures for keyword in signature.keywords}
    )
    lowercase_text = F.translate(
        F.coalesce(F.col("row.text"), F.lit("")),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    steps = {
        "words": F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0),
        "keywords": F.array_intersect(
            "words", _nested_literal(keywords, "array<string>")
        ),
        "found": F.sort_array(
            _find_matches(F.col("words"), F.col("keywords"), signatures)
        ),
        "reach": _running_maximum(F.col("found.end")),
        "outermost": F.filter("found", lambda match, at: ~_is_nested(match, at)),
        "detections": _resolve_overlaps(
            F.col("outermost"), F.filter("found", _is_nested), signatures
        ),
    }
    scanned = nest(docs)
    for name, step in steps.items():
        # A generator stops Catalyst from inlining a step into the next step's lambdas, which would recompute it per word.
        scanned = scanned.withColumn(name, F.explode(F.array(step)))

    unsuppressed = F.filter(
        "detections", lambda detection: ~detection["is_suppressed"]
    )["signature"]
    return unnest(
        scanned,
        n_words=F.size("words").cast("long"),
        detections=F.col("detections"),
        licenses=F.sort_array(F.array_compact(F.array_distinct(unsuppressed["label"]))),
        license_terms=F.sort_array(
            F.array_compact(F.array_distinct(unsuppressed["terms"]))
        ),
        license_score=F.coalesce(F.array_max(unsuppressed["confidence"]), F.lit(0.0)),
    )


def drop_restricted(
    docs: DataFrame, excluded_terms: Sequence[str] = RESTRICTIVE_TERMS
) -> DataFrame:
    """Drop rows in which ``scan_licenses`` finds a license with ``excluded_terms``. Other rows are unchanged."""
    scanned = scan_licenses(nest(docs, text=F.col("text")))
    return unnest(
        scanned.where(
            ~F.arrays_overlap(
                "license_terms", _nested_literal(list(excluded_terms), "array<string>")
            )
        )
    )


def _find_matches(
    words: Column, keywords: Column, signatures: Sequence[Signature]
) -> Column:
    """Return all matches as structs that sort by ``start``, then descending length, then signature ``rank``."""
    ranks_by_keyword = defaultdict(list)
    for rank, signature in enumerate(signatures):
        for keyword in signature.keywords:
            ranks_by_keyword[keyword].append(rank)

    def extract_matched_texts(keyword: Column, window: Column) -> Column:
        cases = F.when(F.lit(False), None)
        for word, ranks in ranks_by_keyword.items():
            extractions = (
                F.regexp_extract(window, signatures[rank].regex, 0) for rank in ranks
            )
            cases = cases.when(keyword == word, F.array(*extractions))
        return cases

    def find_matches_at(at: Column) -> Column:
        def build_match(matched_text: Column, rank: Column) -> Column:
            start = at - F.regexp_count(
                F.substring_index(matched_text, "<", 1), F.lit(" ")
            )
            end = start + F.regexp_count(matched_text, F.lit(" ")) + 1
            match = F.struct(
                start.alias("start"),
                (-end).alias("order"),
                rank.alias("rank"),
                end.alias("end"),
            )
            return F.when(matched_text != "", match)

        left_context = F.slice(
            words,
            F.greatest(at - CONTEXT_WORDS, F.lit(0)) + 1,
            F.least(at, F.lit(CONTEXT_WORDS)),
        )
        window = F.concat_ws(
            " ",
            left_context,
            F.concat(F.lit("<"), words[at], F.lit(">")),
            F.slice(words, at + 2, CONTEXT_WORDS),
        )
        matched_texts = F.transform(
            F.array(window), lambda text: extract_matched_texts(words[at], text)
        )[0]
        return F.array_compact(
            F.zip_with(
                matched_texts,
                _nested_literal(ranks_by_keyword, "map<string, array<int>>")[words[at]],
                build_match,
            )
        )

    positions = F.when(
        F.size(keywords) > 0, F.sequence(F.lit(0), F.size(words) - 1)
    ).otherwise(F.array())
    return F.flatten(
        F.transform(
            F.filter(positions, lambda at: F.array_contains(keywords, words[at])),
            find_matches_at,
        )
    )


def _running_maximum(values: Column) -> Column:
    """Return the running maximum of an array. Doubling the lookback distance each pass keeps long arrays cheap."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        distance = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc, lambda value, at: F.greatest(value, F.get(acc, at - distance))
        )

    exponents = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    return F.aggregate(exponents, values.cast("array<int>"), scan_step)


def _is_nested(match: Column, at: Column) -> Column:
    """Return whether this match is contained in one that precedes it in sort order."""
    return F.coalesce(F.get("reach", at - 1) >= match["end"], F.lit(False))


def _resolve_overlaps(
    outermost: Column, nested: Column, signatures: Sequence[Signature]
) -> Column:
    """Convert all matches to detections. Outermost matches have distinct starts, so only nearby ones can overlap."""
    signature_structs = _nested_literal(
        [signature._asdict() for signature in signatures], _SIGNATURES_SCHEMA
    )
    max_match_words = 2 * CONTEXT_WORDS + 1

    def with_suppression_flag(match: Column, is_suppressed: Column) -> Column:
        return match.withField("is_suppressed", is_suppressed)

    def has_higher_priority_overlap(match: Column, at: Column) -> Column:
        nearby_matches = F.slice(
            outermost,
            F.greatest(at - max_match_words, F.lit(0)) + 1,
            2 * max_match_words,
        )
        return F.exists(
            nearby_matches,
            lambda other: (other.rank < match.rank)
            & (other.start < match.end)
            & (match.start < other.end),
        )

    def to_detection(match: Column) -> Column:
        fields = (match[name].alias(name) for name in ("start", "end", "is_suppressed"))
        return F.struct(*fields, signature_structs[match["rank"]].alias("signature"))

    matches = F.concat(
        F.transform(
            outermost,
            lambda match, at: with_suppression_flag(
                match, has_higher_priority_overlap(match, at)
            ),
        ),
        F.transform(nested, lambda match: with_suppression_flag(match, F.lit(True))),
    )
    return F.transform(F.sort_array(matches), to_detection)


def _nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal from JSON to avoid a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
