"""Small synthetic corpora for the tests."""

import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from forecourt.runtime import small_table

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for intermediate and output columns.
CLASHING_NAMES = (
    *(
        "row",
        "block",
        "tag",
        "node",
        "size",
        "checksum",
        "lines",
        "dropped",
        "identity",
        "rate",
        "first",
        "count",
    ),
    *(
        "length",
        "task",
        "claim",
        "digest",
        "key",
        "shard",
        "width",
        "vector",
        "score",
        "spans",
        "_lane",
        "a.b",
    ),
)


def lower(text):
    return text.translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng, n_words, vocab_size=3_000):
    return " ".join(f"w{int(vocab_size ** rng.random())}x" for _ in range(n_words))


def make_edge_case_rows():
    """Return (doc_id, text) rows with nulls, empty and very long texts, duplicate rows and duplicate ids."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 70)
    return [
        (9_001, None),
        (9_002, ""),
        (9_003, " \t\n\x0b\x0c\r "),
        (9_004, "One"),
        (9_005, " oNE\n"),
        (9_006, "É é\u00a0É\u2028x \x00 \x85 😀 <|endoftext|>\r\n\r\n"),
        (9_007, generate_text(rng, 30_000)),
        (9_008, duplicate_text),
        (9_008, duplicate_text),
        (9_008, generate_text(rng, 60)),
        (None, duplicate_text),
        (None, generate_text(rng, 60)),
        (None, None),
        (-(2**62), "a " * 300),
        (2**62, "a " * 400),
    ]


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Build a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    return with_clashing_columns(small_table(spark, rows, schema).repartition(3))


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def to_multiset(rows):
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows))
