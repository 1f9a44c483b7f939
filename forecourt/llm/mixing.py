"""Mix sources to target weights by Poisson resampling, in pure Spark SQL.

A source's sampling rate is its target size divided by its actual size. Each document's copy count is drawn from a
Poisson distribution with that mean, which both downsamples large sources and upsamples small ones. All random
draws are derived from document hashes, so they are deterministic across partitionings and task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.draws import DEFAULT_SEED, random_uniform
from forecourt.llm.rows import nest, unnest
from forecourt.operators.lookup import Lookup, null_safe_join, with_group_aggregates
from forecourt.runtime import small_table

COPIES_PER_TASK_ROW = 64


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    size: Column | None = None,
    epochs: float = 1.0,
    exponent: float = 0.5,
) -> DataFrame:
    """Return the ``size``, target ``share`` of the mix and sampling ``rate`` for each ``source``.

    ``size`` is the per-document size and defaults to 1; null or negative values count as 0. The mix is ``epochs``
    times the corpus size. Shares are ``weights`` normalized to sum to 1 over the sources present; sources with
    no weight or zero size are excluded. Without ``weights``, a source's weight is its size raised to
    ``exponent``, which reduces the imbalance between sources. A null source is treated like any other.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    doc_size = (
        F.lit(1.0)
        if size is None
        else F.greatest(F.nanvl(size.cast("double"), F.lit(0.0)), F.lit(0.0))
    )
    sources = (
        docs.groupBy("source").agg(F.sum(doc_size).alias("size")).where("size > 0")
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", exponent))
    else:
        source_weights = small_table(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
        sources = null_safe_join(
            sources, source_weights.where("weight > 0"), ["source"], "inner"
        )
    sources = with_group_aggregates(sources, all_weight=F.sum("weight"))
    share = F.col("weight") / F.col("all_weight")
    target_size = epochs * (docs.agg(F.sum(doc_size)).first()[0] or 0.0)
    return sources.select(
        "source",
        "size",
        share.alias("share"),
        (share * target_size / F.col("size")).alias("rate"),
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Resample each row at the ``rate`` of its ``source``, and return all copies in a global random order.

    Adds a zero-based ``copy`` index and ``shuffle_key``, which the result is sorted by. Sources missing from ``rates``
    are dropped. Texts are unchanged, including null or long ones. Random draws depend on ``doc_id`` and ``text``,
    so null IDs are safe, and duplicate rows get the same copy count and keys, making their copies adjacent.
    Other columns pass through unless an output column overwrites them. Empty input returns an empty result.
    """
    distributions = Lookup.of(_build_poisson_cdf_tables(rates), ["source"])
    rows = distributions.attach(
        nest(docs, source=F.col("source"), identity=F.xxhash64("doc_id", "text")),
        "inner",
    )
    uniform_draw = random_uniform("identity", "copies", seed)
    n_copies = F.col("least") + F.size(
        F.filter("cumulative", lambda probability: probability <= uniform_draw)
    )
    # Keep the row struct last in the input to each explode. Spark loses track of columns after a struct whose fields it prunes.
    sampled = rows.select("identity", n_copies.alias("n_copies"), "row").where(
        "n_copies > 0"
    )

    last_copy_index = F.col("n_copies") - 1
    batch_starts = F.sequence(F.lit(0), last_copy_index, F.lit(COPIES_PER_TASK_ROW))
    batches = sampled.select(
        "identity", "n_copies", F.explode(batch_starts).alias("first"), "row"
    )
    if not distributions.table.where(F.col("rate") > COPIES_PER_TASK_ROW).isEmpty():
        # Repartition to avoid skew: a tiny, heavily upsampled source would otherwise be exploded by the few tasks that read it.
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        batches = batches.repartition(n_partitions, "identity", "first")
    copy_indices = F.sequence(
        "first", F.least(F.col("first") + (COPIES_PER_TASK_ROW - 1), last_copy_index)
    )
    copies = batches.withColumn("copy", F.explode(copy_indices))
    shuffle_key = F.xxhash64(F.lit(seed), "identity", "copy")
    return unnest(copies, copy=F.col("copy"), shuffle_key=shuffle_key).orderBy(
        "shuffle_key"
    )


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF, starting at ``least``, a lower bound on the count a 53-bit draw can produce.

    Probabilities use the recurrence p(k) / p(k - 1) = rate / k, accumulated in log space to avoid underflow.
    """
    rate, count = F.col("rate"), F.col("count")
    half_width = 9 * F.sqrt(rate) + 20
    counts = F.sequence(
        F.greatest(F.floor(rate - half_width), F.lit(0)), F.ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    probabilities = (
        rates.where("rate > 0")
        .select("source", "rate", F.explode(counts).alias("count"))
        .withColumn(
            "log_mass",
            F.sum(F.log(rate / F.greatest(count, F.lit(1)))).over(cumulative_window),
        )
        .withColumn(
            "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(source_window))
        )
        .withColumn(
            "cumulative",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
    )
    return probabilities.groupBy("source", "rate").agg(
        F.min("count").alias("least"),
        F.sort_array(F.collect_list("cumulative")).alias("cumulative"),
    )
