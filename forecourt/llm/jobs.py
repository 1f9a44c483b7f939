"""Jobs that run each operator on a full table from an input directory, using production settings.

The jobs output counts and digests instead of texts, so results are cheap to store and compare.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.jaccard import group_near_duplicates
from forecourt.llm.kernels.patterns import PII_KINDS
from forecourt.llm.language_model import score_documents
from forecourt.llm.licenses import scan_licenses
from forecourt.llm.line_dedup import drop_frequent_lines
from forecourt.llm.mixing import mix_sources, compute_sampling_rates
from forecourt.llm.packing import pack_documents
from forecourt.llm.personal_data import Tagger, find_personal_data, generate_weak_labels
from forecourt.llm.quality import evaluate_quality
from forecourt.llm.substrings import remove_repeated_passages
from forecourt.llm.url_rules import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from forecourt.llm.vector_search import VectorIndex
from forecourt.runtime import small_table
from forecourt.sources.tables import table_path

# The crawl policy, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# Signatures that match only the names of the three most common licenses.
PLAIN_LICENSE_NAMES = ("<mit> license", "<apache> license", "general public <license>")


def get_equivalent_sql() -> dict[str, str]:
    """Return equivalent DuckDB queries over the input tables, keyed by job name, for jobs expressible in SQL."""
    return {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.glob("sql/*.sql"))
    }


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on 80% of them. ``base_score`` is the unigram baseline."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    scores = score_documents(read_documents(spark, data_dir), is_training=~is_held_out)
    renamed = scores.withColumnsRenamed(
        {"is_training": "held_out", "unigram_score": "base_score"}
    )
    return renamed.withColumn("held_out", is_held_out)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    groups = group_near_duplicates(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked according to the crawl policy."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    return apply_url_rules(pages, small_table(spark, URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag per document. ``base_failed`` flags overly short or repetitive ones."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(read_documents(spark, data_dir), report=metric_cols)
    base_failed = "n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed"
    return evaluated.selectExpr(
        "doc_id", *metric_cols, base_failed, "rejected_by IS NULL AS kept"
    )


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and report line counts and a digest of each remaining text."""
    cleaned = drop_frequent_lines(
        read_documents(spark, data_dir).select("doc_id", "text"), min_docs=10
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def balanced_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch where each source's share of characters is proportional to the square root of its size."""
    docs = read_documents(spark, data_dir)
    return mix_sources(docs, compute_sampling_rates(docs, size=F.col("n_chars")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in every document. The counts and the digest cover only pattern-matched spans."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        by_kind = F.concat(*(filter_by_kind(spans, kind) for kind in PII_KINDS))
        return F.array_join(
            F.transform(
                by_kind, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_documents(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return find_personal_data(docs, Tagger.fit(generate_weak_labels(docs))).select(
        "doc_id",
        *(
            F.size(filter_by_kind(pattern_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the top 20 neighbours by inner product for every twentieth id."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return VectorIndex.build(vectors).search(
        vectors.where(F.col("vec_id") % 20 == 0), k=20
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and report the position of each chunk."""
    chunks = pack_documents(read_documents(spark, data_dir))
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes found in an earlier document, and report counts and a digest of each remaining text."""
    return remove_repeated_passages(
        read_documents(spark, data_dir), min_length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with its licenses. Baseline columns cover ``PLAIN_LICENSE_NAMES`` matches, even if suppressed."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    base_detections = F.filter(
        "detections",
        lambda detection: detection["signature"]["pattern"].isin(*PLAIN_LICENSE_NAMES),
    )
    return (
        scan_licenses(read_documents(spark, data_dir).select("doc_id", "text"))
        .withColumn("base", base_detections)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").cast("long").alias("first_word"),
            F.array_max("base.start").cast("long").alias("last_word"),
            format_labels(F.col("base.signature.label")).alias("base_labels"),
            format_labels(F.concat("base.signature.label", "licenses")).alias("labels"),
            F.col("license_score").alias("score"),
            F.array_join("license_terms", ",").alias("terms"),
        )
    )
