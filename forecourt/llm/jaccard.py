"""Group near duplicates using an exact Jaccard similarity join on word shingles (PPJoin+; Xiao et al. 2008).

Each document's shingles are sorted by ascending frequency. Two similar documents must then share one of their
first few shingles, so only those prefixes are joined. Length and position filters prune candidate pairs during
the join, a suffix filter follows, and each remaining pair is verified once.

Large groups are never expanded into all their pairs. Documents with identical sets collapse into one node. For each
prefix shingle, documents are first paired with only a few hubs, which connects most of a near-duplicate group. A
second join then checks every remaining pair that spans two components, so no connection is missed.

Texts generated from the same template share prefix shingles without reaching the threshold, so they stay in
separate components. The second join partitions these skewed keys into tiles and compares short bitmaps of the sets
in the join condition, so such pairs are never stored, shuffled or verified.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.blocks import BLOCK_BYTES, Block, Blocks
from forecourt.llm.components import connected_components
from forecourt.llm.kernels.buffers import (
    flatten_bytes,
    distinct,
    lengths_to_offsets,
    run_start_mask,
    expand_runs,
)
from forecourt.llm.kernels.messages import COUNT_SERVICE, Request, build_count_request
from forecourt.llm.kernels.overlap import (
    BITMAP_WORDS,
    SortedSets,
    parity_bitmap,
    has_min_overlap,
)
from forecourt.llm.kernels.words import WordStream, encode_words
from forecourt.llm.rows import nest, unnest
from forecourt.llm.scratch import ScratchDirectory, limit_arrow_batch_size, materialise
from forecourt.llm.tiles import join_in_tiles
from forecourt.operators.datasets import union_all
from forecourt.operators.lookup import SALT_BUCKET, Lookup, salt_skewed_keys
from forecourt.runtime import small_table

BLOCKS_PER_BUCKET = 4
VISITORS_PER_LANE = 5_000
PAIRS_PER_LANE = 500_000

_SHINGLE_SET_SCHEMA = (
    "doc_id bigint, checksum bigint, size bigint, fingerprint binary, "
    "prefix array<bigint>, bitmap array<bigint>, shared binary"
)
_DOCUMENT_KEYS = ["doc_id", "checksum"]
_POSTING_CLASS_KEYS = ["shingle", "root", "size", "rest"]
_OTHER_POSTING_CLASS_KEYS = ["shingle", "other_root", "other_size", "other_rest"]

# Each bitmap word gets its own column, since join conditions read columns several times faster than array elements.
_BITS, _ALL_BITS, _ANY_BITS = (
    [f"{prefix}_{word}" for word in range(BITMAP_WORDS)]
    for prefix in ("bits", "all", "any")
)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents that are connected, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    Returns one row per document: ``doc_id``, ``checksum`` (xxhash64 of the text), ``n_shingles``,
    ``component_id`` (the group's smallest id), ``component_size`` and ``is_first``, which is true for exactly one
    row per group, a row with that id. Shingles are identified by 64-bit hashes; the threshold comparison is exact.

    A text shorter than a shingle counts as one shingle, and long texts are not truncated. A text that is null or has
    no words has no shingles and matches nothing. Repeated rows are treated like any other duplicates, equal ids alone
    do not make a match, and null ids sort last. Other columns are ignored, and empty input gives an empty result.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        sets = _Sets.of(scratch, docs, shingle_words, threshold, block_bytes)
        checked_pairs = _verify(
            _filter_pairs(
                _pair_with_hubs(_postings(sets.distinct, sets.ratio)), sets.ratio
            ),
            sets,
        )
        roots = connected_components(
            checked_pairs.where("is_link").select("left", "right")
        )

        candidate_pairs = _filter_pairs(
            _pair_across_components(sets, roots), sets.ratio
        )
        unchecked_pairs = candidate_pairs.join(
            checked_pairs, ["left", "right"], "left_anti"
        )
        new_edges = (
            _verify(unchecked_pairs, sets).where("is_link").select("left", "right")
        )
        if not new_edges.isEmpty():
            roots = connected_components(roots.union(new_edges))
        return materialise(_label_documents(sets, roots))


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs, unlike ``group_near_duplicates``, which finds only enough to connect each group.

    Returns the pairs (``left``, ``right``) of distinct shingle sets, and a mapping from each document's ``doc_id``
    to its ``set_id``. Edge cases are handled as in ``group_near_duplicates``. Both the output size and the cost can
    be quadratic in the number of near duplicates.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        sets = _Sets.of(scratch, docs, shingle_words, threshold, block_bytes)
        empty_roots = small_table(docs.sparkSession, [], "node bigint, root bigint")
        checked_pairs = _verify(
            _filter_pairs(_pair_across_components(sets, empty_roots), sets.ratio), sets
        )
        representatives = Lookup.of(
            sets.classes.selectExpr("fingerprint", "node AS first_node"),
            ["fingerprint"],
        )
        members = representatives.attach(sets.rows).select(
            "doc_id", F.coalesce("first_node", "node").alias("set_id")
        )
        return materialise(
            checked_pairs.where("is_link").select("left", "right")
        ), materialise(members)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest id from each ``group_near_duplicates`` group, preserving all columns."""
    groups = group_near_duplicates(docs, shingle_words, threshold).where(
        "component_size > 1"
    )
    keep_flags = groups.groupBy(*_DOCUMENT_KEYS).agg(
        F.max("is_first").alias("stays"), F.count("*").alias("n_rows")
    )
    duplicates = Lookup.of(keep_flags.where("NOT stays OR n_rows > 1"), _DOCUMENT_KEYS)
    flagged = duplicates.attach(
        nest(docs, doc_id=F.col("doc_id"), checksum=F.xxhash64("text"))
    )
    deduplicated = flagged.where(F.col("stays").isNull())
    if not duplicates.table.where("stays").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.where("stays").dropDuplicates(_DOCUMENT_KEYS)
        )
    return unnest(deduplicated)


@dataclass(frozen=True)
class _Sets:
    """The shingle sets of a corpus, each sorted by shingle frequency.

    ``rows`` assigns every document a ``node`` id. ``classes`` holds one representative node for each distinct set
    that may have a match, and ``distinct`` holds the set data for those nodes.
    """

    scratch: ScratchDirectory
    ratio: Fraction
    n_buckets: int
    rows: DataFrame
    classes: DataFrame
    distinct: DataFrame

    @classmethod
    def of(
        cls,
        scratch: ScratchDirectory,
        docs: DataFrame,
        shingle_words: int,
        threshold: float,
        block_bytes: int,
    ) -> "_Sets":
        """Compute the document frequency of every shingle, and sort each document's shingles by it."""
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )
        ratio = Fraction(threshold).limit_denominator(10**6)
        tags = {"doc_id": F.col("doc_id").cast("long"), "checksum": F.xxhash64("text")}
        with ScratchDirectory(docs.sparkSession) as count_scratch:
            blocks = Blocks.cut(count_scratch, docs, encode_words, block_bytes, **tags)
            frequencies = blocks.exchange(
                partial(_count_shingles, n=shingle_words), COUNT_SERVICE
            )
            sorted_sets = blocks.visit(
                partial(_sort_shingles_by_frequency, n=shingle_words, ratio=ratio),
                _SHINGLE_SET_SCHEMA,
                [frequencies],
            )
            rows = scratch.table(
                sorted_sets.withColumn("node", F.monotonically_increasing_id())
            )

        sort_key = F.struct(
            F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "node"
        )
        classes = scratch.table(
            rows.where(F.col("fingerprint").isNotNull())
            .groupBy("fingerprint")
            .agg(F.min(sort_key).alias("first"), F.count("*").alias("n_rows"))
            .withColumn("node", F.col("first.node"))
        )
        first_rows = rows.join(
            classes.select("node").hint("shuffle_hash"), "node", "left_semi"
        )
        payload_cols = "prefix", "bitmap", "shared"
        representatives = scratch.table(
            first_rows.select("node", "size", *payload_cols)
        )
        n_buckets = math.ceil(blocks.n_full_blocks / BLOCKS_PER_BUCKET) + 1
        return cls(
            scratch,
            ratio,
            n_buckets,
            rows.drop(*payload_cols),
            classes,
            representatives,
        )


def _build_shingle_sets(
    block: Block, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingle hashes, and its distinct (document, shingle) pairs as two index arrays."""
    stream = WordStream(*block.arrays)
    words_in_shingle = np.clip(stream.n_words, 1, n)
    doc_indices, positions = expand_runs(stream.n_words - words_in_shingle + 1)
    hashes, _, shingle_indices = distinct(
        stream.gram_hashes(n)[
            (stream.starts + words_in_shingle)[doc_indices] + positions
        ]
    )
    packed_pairs = np.sort(doc_indices << 32 | shingle_indices)
    packed_pairs = packed_pairs[run_start_mask(packed_pairs)]
    return hashes, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _count_shingles(block: Block, n: int) -> Request:
    hashes, _, shingle_indices = _build_shingle_sets(block, n)
    return build_count_request(hashes, np.bincount(shingle_indices))


def _sort_shingles_by_frequency(block: Block, n: int, ratio: Fraction) -> pa.Table:
    """Sort each document's shingles from rare to common, encoded as integers whose high bits increase with frequency.

    Shingles unique to one document sort first and are omitted. If they fill the whole prefix, the set is omitted too.
    """
    hashes, doc_indices, shingle_indices = _build_shingle_sets(block, n)
    frequencies = block.answers[0].reshape(-1, 2)[:, 0]
    frequency_bins = np.minimum(2 * np.log2(frequencies), 63).astype(np.int64)
    tokens = frequency_bins << 57 | (hashes >> np.uint64(7)).astype(np.int64)
    sizes = np.bincount(doc_indices, minlength=len(block.tags))
    n_shared = np.bincount(
        doc_indices[frequencies[shingle_indices] > 1], minlength=len(sizes)
    )
    prefix_lengths = n_shared + (-sizes * ratio.numerator) // ratio.denominator + 1

    offsets = lengths_to_offsets(sizes)
    fingerprints, prefixes, bitmaps, shared = ([None] * len(sizes) for _ in range(4))
    for row in np.flatnonzero((prefix_lengths > 0) & (sizes > 0)):
        doc_shingles = shingle_indices[offsets[row] : offsets[row + 1]]
        sorted_tokens = np.sort(tokens[doc_shingles])[-n_shared[row] :]
        fingerprints[row], bitmaps[row] = xxhash.xxh3_128_digest(
            hashes[doc_shingles]
        ), parity_bitmap(tokens[doc_shingles])
        prefixes[row], shared[row] = (
            sorted_tokens[: prefix_lengths[row]],
            sorted_tokens.tobytes(),
        )
    return pa.table(
        {
            "doc_id": block.tags.field("doc_id"),
            "checksum": block.tags.field("checksum"),
            "size": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "bitmap": pa.array(bitmaps, pa.list_(pa.int64())),
            "shared": pa.array(shared, pa.binary()),
        }
    )


def _postings(sets: DataFrame, ratio: Fraction, *extra_cols: str) -> DataFrame:
    """Explode each set's prefix into one row per ``shingle``. ``rest`` counts the shingles from that one onward."""
    n_shared = (
        F.size("prefix")
        + _ceil_div(F.col("size") * ratio.numerator, ratio.denominator)
        - 1
    )
    exploded = sets.select(
        "node", "size", *extra_cols, n_shared.alias("n_shared"), F.posexplode("prefix")
    )
    return exploded.selectExpr(
        "col AS shingle", "node", "size", "n_shared - pos AS rest", *extra_cols
    )


def _pair_with_hubs(postings: DataFrame) -> DataFrame:
    """Pair the sets that share a prefix shingle with its hub, the set in which that shingle has the earliest position.

    The hub may be only an excerpt of the other documents, so each group of three or more equally sized sets also
    gets its own hub, which is paired with the hub of the group with the next smaller set size.
    """
    posting = F.struct(
        (F.col("size") - F.col("rest")).alias("position"), "node", "size", "rest"
    )

    def select_hubs(*keys: str, min_count: int) -> Lookup:
        hubs = postings.groupBy(*keys).agg(
            F.min(posting).alias("hub"), F.count("*").alias("n")
        )
        return Lookup.of(hubs.where(F.col("n") >= min_count).drop("n"), keys)

    shingle_hubs = select_hubs("shingle", min_count=2)
    size_hubs = select_hubs("shingle", "size", min_count=3)
    previous_hub = F.lag("hub").over(Window.partitionBy("shingle").orderBy("size"))
    chained_hubs = size_hubs.table.select(
        "shingle", "hub.node", "size", "hub.rest", previous_hub.alias("hub")
    )
    pairs = union_all(
        [
            shingle_hubs.attach(postings, "inner"),
            size_hubs.attach(postings, "inner"),
            chained_hubs,
        ]
    )
    hub_cols = {
        f"other_{name}": F.col("hub")[name] for name in ("node", "size", "rest")
    }
    return pairs.withColumns(hub_cols).where("node != other_node")


def _pair_across_components(sets: _Sets, roots: DataFrame) -> DataFrame:
    """Pair sets from different components that share a prefix shingle and pass the filters at that shingle.

    A shingle's postings with the same component, size and position form a class, summarised by the bitwise AND and
    OR of its bitmaps. Whole classes are filtered before individual sets are joined. The smaller set of a pair must
    contain the shingle within an even shorter prefix (the indexing prefix).
    """
    scratch, ratio = sets.scratch, sets.ratio
    postings = _get_cross_component_postings(sets, roots)
    bitmap_bounds = postings.groupBy(_POSTING_CLASS_KEYS).agg(
        *map(F.bit_and, _BITS), *map(F.bit_or, _BITS)
    )
    classes = scratch.table(
        bitmap_bounds.toDF(*_POSTING_CLASS_KEYS, *_ALL_BITS, *_ANY_BITS)
    )
    index_classes = _add_other_prefix(
        classes.where(F.col("rest") >= _min_overlap(2 * F.col("size"), ratio))
    )
    is_larger = F.expr(
        "size > other_size AND root != other_root OR size = other_size AND root > other_root"
    )
    is_candidate = (
        is_larger
        & _passes_filters(ratio)
        & _passes_bitmap_filter(ratio, _ALL_BITS, _ANY_BITS)
    )
    class_pairs = (
        join_in_tiles(classes, index_classes, ["shingle"])
        .where(is_candidate)
        .select(*_POSTING_CLASS_KEYS, *_OTHER_POSTING_CLASS_KEYS[1:])
    )

    probe_postings = scratch.table(
        Lookup.of(class_pairs, _POSTING_CLASS_KEYS).attach(postings, "inner")
    )
    pairs = join_in_tiles(
        probe_postings, _add_other_prefix(postings), _OTHER_POSTING_CLASS_KEYS
    )
    return pairs.where(_passes_bitmap_filter(ratio, _BITS, _BITS))


def _get_cross_component_postings(sets: _Sets, roots: DataFrame) -> DataFrame:
    """Return the postings, with root and bitmap, for prefix shingles that occur in more than one component."""
    bitmap_cols = (F.col("bitmap")[word].alias(name) for word, name in enumerate(_BITS))
    with_roots = sets.distinct.select("node", "size", "prefix", *bitmap_cols).join(
        roots, "node", "left"
    )
    labelled = sets.scratch.table(
        with_roots.withColumn("root", F.coalesce("root", "node"))
    )
    postings = _postings(labelled, sets.ratio, "root", *_BITS)
    spans_components = (F.min("root") != F.max("root")).alias("is_contested")
    cross_component_shingles = (
        postings.groupBy("shingle")
        .agg(spans_components)
        .where("is_contested")
        .select("shingle")
    )
    return sets.scratch.table(
        Lookup.of(cross_component_shingles, ["shingle"]).attach(postings, "left_semi")
    )


def _add_other_prefix(postings: DataFrame) -> DataFrame:
    return postings.withColumnsRenamed(
        {name: f"other_{name}" for name in postings.columns if name != "shingle"}
    )


def _filter_pairs(candidates: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the distinct pairs that pass the filters, with the minimum overlap each requires."""
    min_overlap = _min_overlap(F.col("size") + F.col("other_size"), ratio)
    return (
        candidates.where(_passes_filters(ratio))
        .groupBy(
            F.least("node", "other_node").alias("left"),
            F.greatest("node", "other_node").alias("right"),
        )
        .agg(F.min(min_overlap).alias("needed"))
    )


def _passes_filters(ratio: Fraction) -> Column:
    """Build the predicate for the length and position filters.

    ``rest`` counts a set's shingles from the matching one onward. At a pair's first match, it is an upper bound on
    the overlap.
    """
    size = F.col("size")
    other_size = F.col("other_size")
    passes_length_filter = (
        F.least(size, other_size) * ratio.denominator
        >= F.greatest(size, other_size) * ratio.numerator
    )
    return passes_length_filter & (
        F.least("rest", "other_rest") >= _min_overlap(size + other_size, ratio)
    )


def _passes_bitmap_filter(
    ratio: Fraction, all_bits: list[str], any_bits: list[str]
) -> Column:
    """Build the predicate for the bitmap filter.

    Each bit that is set in every bitmap on one side and in none on the other implies a shingle the pair does not share.
    """
    n_differing_bits = sum(
        F.expr(
            f"bit_count(({all_col} & ~other_{any_col}) | (other_{all_col} & ~{any_col}))"
        )
        for all_col, any_col in zip(all_bits, any_bits, strict=True)
    )
    total_size = F.col("size") + F.col("other_size")
    return n_differing_bits <= total_size - 2 * _min_overlap(total_size, ratio)


def _min_overlap(total_size: Column, ratio: Fraction) -> Column:
    """Return the minimum overlap two sets need to reach the similarity threshold."""
    return _ceil_div(total_size * ratio.numerator, ratio.numerator + ratio.denominator)


def _verify(pairs: DataFrame, sets: _Sets) -> DataFrame:
    """Check whether each candidate pair reaches the similarity threshold.

    A left set is sent once to each bucket of right sets, regardless of how many candidates it has there. Buckets with
    too many left sets or pairs, such as the one holding a large group's hub, are salted and their right sets replicated.
    """

    def hash_bucket(node_col: str) -> Column:
        return F.pmod(F.xxhash64(node_col), F.lit(sets.n_buckets)).alias("bucket")

    candidates = F.collect_list(F.struct("right", "needed")).alias("partners")
    probes = sets.scratch.table(
        pairs.groupBy(F.col("left").alias("node"), hash_bucket("right")).agg(candidates)
    )
    right_sets = sets.distinct.select(hash_bucket("node"), "node", "shared").toDF(
        "bucket", "resident", "resident_shared"
    )
    row_weight = F.greatest(
        F.lit(1), F.size("partners") * (VISITORS_PER_LANE / PAIRS_PER_LANE)
    )
    probes, right_sets = salt_skewed_keys(
        probes,
        right_sets,
        ["bucket"],
        VISITORS_PER_LANE,
        F.xxhash64("node", "bucket"),
        row_weight,
    )
    left_sets = probes.hint("shuffle_hash").join(
        sets.distinct.select("node", "shared"), "node"
    )
    cogrouped = left_sets.groupBy("bucket", SALT_BUCKET).cogroup(
        right_sets.groupBy("bucket", SALT_BUCKET)
    )
    with limit_arrow_batch_size(pairs.sparkSession):
        return sets.scratch.table(
            cogrouped.applyInArrow(
                _verify_bucket, "left bigint, right bigint, is_link boolean"
            )
        )


def _verify_bucket(visitors: pa.Table, residents: pa.Table) -> pa.Table:
    """Verify one bucket's candidate pairs between left sets (``visitors``) and right sets (``residents``).

    Full sets are compared, because a pair generated through a hub may also share rarer shingles whose hub was a third set.
    """

    def decode_sets(shared: pa.ChunkedArray) -> SortedSets:
        data, n_bytes = flatten_bytes(shared)
        return SortedSets.of(data.view(np.int64), n_bytes // 8)

    candidates = visitors["partners"].combine_chunks()
    left_indices, (right_nodes, min_overlap) = (
        pc.list_parent_indices(candidates),
        candidates.flatten().flatten(),
    )
    left_sets = decode_sets(visitors["shared"])[left_indices.to_numpy()]
    right_sets = decode_sets(residents["resident_shared"])[
        pc.index_in(right_nodes, residents["resident"]).to_numpy()
    ]
    is_match = has_min_overlap(left_sets, right_sets, min_overlap.to_numpy())
    return pa.table(
        {
            "left": visitors["node"].take(left_indices),
            "right": right_nodes,
            "is_link": is_match,
        }
    )


def _label_documents(sets: _Sets, roots: DataFrame) -> DataFrame:
    with_roots = sets.classes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    groups = with_roots.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("n_rows").alias("n_rows")
    )
    groups = groups.selectExpr(
        "root", "first.doc_id AS first_id", "first.node AS first_node", "n_rows"
    )
    labels = (
        Lookup.of(groups, ["root"])
        .attach(with_roots.select("fingerprint", "root"))
        .drop("root")
    )
    return (
        Lookup.of(labels, ["fingerprint"])
        .attach(sets.rows)
        .select(
            *_DOCUMENT_KEYS,
            F.col("size").alias("n_shingles"),
            F.coalesce("first_id", "doc_id").alias("component_id"),
            F.coalesce("n_rows", F.lit(1)).alias("component_size"),
            (F.coalesce("first_node", "node") == F.col("node")).alias("is_first"),
        )
    )


def _ceil_div(numerator: Column, denominator: int) -> Column:
    return F.call_function("div", numerator + (denominator - 1), F.lit(denominator))
