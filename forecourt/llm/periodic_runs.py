"""Detect and collapse consecutively repeated phrases, as found in degenerate model output and spam.

A run is a maximal span in which each word equals the word ``period`` positions later, using the smallest such
period. Each text is processed within its input partition, so no shuffle is needed.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.kernels.buffers import text_blocks
from forecourt.llm.kernels.periods import RunFinder
from forecourt.llm.rows import nest, unnest

MIN_LENGTH = 24
MIN_REPEATS = 3

_BLOCK_BYTES = 2**20
_RUN_ANALYSIS_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def find_periodic_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add ``n_words``, the ``runs`` of at least ``min_length`` words and ``min_repeats`` periods, and ``collapsed``.

    Each run has a ``start`` (zero-based word offset), a ``length`` and a ``period``. Runs may overlap or be nested,
    and are sorted by start, then period. Word comparison is exact and case-sensitive. The collapsed text omits
    every word of a run after its first period, along with the whitespace preceding that word.

    A null text is treated as empty, and long texts are searched in full for periods of any length. Duplicate rows are kept.
    Other columns pass through, nulls included, unless an output column overwrites them. Empty input returns an empty result.
    """
    analysed = nest(docs, found=_analyse_runs(min_length, min_repeats))
    return unnest(
        analysed,
        **{
            name: F.col("found")[name]
            for name in analysed.schema["found"].dataType.names
        }
    )


def collapse_periodic_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Replace each ``text`` with its collapsed form (see ``find_periodic_runs``). A null text stays null."""
    return docs.withColumn(
        "text",
        F.when(
            F.isnotnull("text"), _analyse_runs(min_length, min_repeats)["collapsed"]
        ),
    )


def _analyse_runs(min_length: int, min_repeats: int) -> Column:
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")
    finder = RunFinder(min_length, min_repeats)

    @F.arrow_udf(_RUN_ANALYSIS_SCHEMA)
    def analyse_texts(texts: pa.Array) -> pa.Array:
        blocks = text_blocks(pa.table({"text": texts}).to_batches(), _BLOCK_BYTES)
        return pa.concat_arrays([finder.describe(block["text"]) for block in blocks])

    return analyse_texts(F.col("text").cast("string"))
