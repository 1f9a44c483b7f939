"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the ``documents`` columns.
Stage 1 drops null, empty and other short texts, and stage 3 drops duplicate rows. Long texts are not
truncated, null IDs and sources are allowed, and an empty corpus produces no sequences. Extra columns pass
through unchanged until packing, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.jaccard import drop_near_duplicates
from forecourt.llm.jobs import read_documents
from forecourt.llm.line_dedup import drop_frequent_lines
from forecourt.llm.mixing import mix_sources, compute_sampling_rates
from forecourt.llm.packing import interleave_sequences, pack_documents
from forecourt.llm.quality import drop_low_quality
from forecourt.llm.scratch import ScratchDirectory

_STAGE_INPUT_COLUMNS = ("doc_id", "text", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including all those with null or empty text."""
    return drop_low_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``. No rows are dropped."""
    aliased_df = _alias_passthrough_columns(docs)
    cleaned_df = drop_frequent_lines(aliased_df, min_docs=10).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return cleaned_df.select(aliased_df.columns).toDF(*docs.columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at Jaccard similarity >= 0.8 over five-word shingles. Documents with no words are all kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch that rebalances the sources. Copies keep the original ID and text, even if null."""
    aliased_df = _alias_passthrough_columns(docs)
    mixed_df = mix_sources(
        aliased_df, compute_sampling_rates(aliased_df, size=F.col("n_chars"))
    )
    return mixed_df.select(aliased_df.columns).toDF(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks into 2,048-token sequences, to be read in ascending ID order.

    ``sequence_id`` and ``offset`` identify a chunk, even across copies. Null or empty text yields one one-token chunk.
    """
    return interleave_sequences(pack_documents(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, last_stage) = STAGES
    with ScratchDirectory(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        # Packing materializes its chunks, so its result no longer depends on the intermediate tables.
        return last_stage(spark, docs, sf_dir)


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns by position so that operator output columns cannot overwrite them."""
    names = (
        name if name.lower() in _STAGE_INPUT_COLUMNS else f"passed_{i}"
        for i, name in enumerate(docs.columns)
    )
    return docs.toDF(*names)
