"""Store a corpus as blocks of documents that look up corpus-wide statistics in hash shards.

Several operators need a statistic for every n-gram of every document. One row per n-gram would shuffle many
times the corpus size, and frequent n-grams would cause skew. Instead, each block pre-aggregates its keys and
sends one packed row to each shard, so a shard receives even the hottest key only once per block. Replies
preserve request order and need no keys. The block table is bucketed, so the texts are never shuffled.
Blocks and shards have fixed sizes; only their number grows with the corpus.

With millions of blocks and shards, packed rows would hold single keys, and a hot key's shard would receive a row
from every block. Above a fan-out limit, requests therefore pass through tiers of relays. Each relay merges requests
from a subset of senders for one range of shards and repartitions them into narrower ranges. This keeps each task's
fan-in and fan-out roughly within the limit, regardless of corpus size.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import alias_columns
from forecourt.llm.kernels.buffers import (
    compress,
    decompress,
    with_memory_release,
    text_blocks,
)
from forecourt.llm.kernels.messages import (
    REPLY_SCHEMA,
    REQUEST_SCHEMA,
    Request,
    ShardService,
    answer_requests,
    pack_request,
    relay_replies,
    relay_requests,
    unpack_numbers,
)
from forecourt.llm.scratch import ScratchDirectory, limit_arrow_batch_size, totals

BLOCK_BYTES = 4 * 2**20
FAN_OUT_CONFIG_KEY = "spark.forecourt.exchangeFanOut"
DEFAULT_FAN_OUT = 8_192


class Block(NamedTuple):
    """A deserialized block: its document tags, encoded texts, and the replies to its requests."""

    number: int
    tags: pa.StructArray
    arrays: list[np.ndarray]
    answers: list[np.ndarray]


@dataclass(frozen=True)
class Blocks:
    """The blocks of a corpus, persisted so that block numbers stay stable across task retries."""

    scratch: ScratchDirectory
    table: DataFrame
    n_full_blocks: float

    @classmethod
    def cut(
        cls,
        scratch: ScratchDirectory,
        docs: DataFrame,
        encode: Callable[[pa.Array], Sequence[np.ndarray]],
        block_bytes: int,
        **tags: Column,
    ) -> "Blocks":
        """Split ``docs`` into blocks and persist them.

        ``encode`` converts a block's texts to unsigned integer arrays. Null texts are passed as empty strings.
        """
        tagged = docs.select(
            F.struct(*alias_columns(tags)).alias("tag"),
            F.coalesce("text", F.lit("")).alias("text"),
        )

        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in text_blocks(batches, block_bytes):
                texts = rows["text"].combine_chunks()
                yield pa.record_batch(
                    {
                        "tags": pa.ListArray.from_arrays(
                            [0, len(rows)], rows["tag"].combine_chunks()
                        ),
                        "arrays": [[compress(array) for array in encode(texts)]],
                        "n_bytes": [texts.nbytes],
                    }
                )

        schema = f"tags array<{tagged.schema['tag'].dataType.simpleString()}>, arrays array<binary>, n_bytes bigint"
        blocks = tagged.mapInArrow(with_memory_release(encode_blocks), schema)
        with limit_arrow_batch_size(scratch.spark):
            table = scratch.bucketed_table(
                blocks.withColumn("block", F.monotonically_increasing_id()), "block"
            )
        return cls(
            scratch,
            table,
            totals(table, n_bytes=F.sum("n_bytes"))["n_bytes"] / block_bytes,
        )

    def visit(
        self,
        func: Callable[[Block], pa.Table],
        schema: str,
        replies: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Apply ``func`` to every block, with that block's ``replies`` from earlier exchanges attached."""
        n_replies = len(replies)

        def apply_without_replies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(batch.num_rows):
                    yield from func(
                        _deserialize_block(batch.slice(row_index, 1), [])
                    ).to_batches()

        def apply_with_replies(block: pa.Table, reply_rows: pa.Table) -> pa.Table:
            replies_by_exchange = (
                reply_rows.filter(pc.equal(reply_rows["exchange"], i))
                for i in range(n_replies)
            )
            return func(
                _deserialize_block(
                    block,
                    [
                        unpack_numbers(rows.sort_by("shard"))
                        for rows in replies_by_exchange
                    ],
                )
            )

        if not replies:
            return self.table.mapInArrow(
                with_memory_release(apply_without_replies), schema
            )
        indexed_replies = (
            reply.withColumn("exchange", F.lit(i)) for i, reply in enumerate(replies)
        )
        replies_by_block = reduce(DataFrame.unionByName, indexed_replies).groupBy(
            "block"
        )
        return (
            self.table.groupBy("block")
            .cogroup(replies_by_block)
            .applyInArrow(apply_with_replies, schema)
        )

    def exchange(
        self,
        build_request: Callable[[Block], Request],
        service: ShardService,
        replies: Sequence[DataFrame] = (),
        load: float = 1,
    ) -> DataFrame:
        """Send every block's request to the shards and persist the replies.

        ``load`` is the number of shards per full block, chosen to keep a shard about the size of a block.
        """
        fan_out = int(
            self.scratch.spark.conf.get(FAN_OUT_CONFIG_KEY, str(DEFAULT_FAN_OUT))
        )
        shards_per_hop = plan_shards_per_hop(
            max(1, math.ceil(self.n_full_blocks * load)), fan_out
        )
        requests = self.visit(
            lambda block: pack_request(
                block.number, build_request(block), shards_per_hop[0]
            ),
            REQUEST_SCHEMA,
            replies,
        )
        return _exchange_requests(requests, service, shards_per_hop, self.scratch)


def plan_shards_per_hop(n_shards: int, fan_out: int) -> list[int]:
    """Return the shard count at each hop, reaching at least ``n_shards`` in as few hops as possible.

    Every hop multiplies the count by the same factor, which is at most ``fan_out``.
    """
    if fan_out < 2:
        raise ValueError(f"{FAN_OUT_CONFIG_KEY} must be at least 2")
    n_hops = next(hops for hops in count(1) if fan_out**hops >= n_shards)
    factor = next(factor for factor in count(1) if factor**n_hops >= n_shards)
    return [factor**hop for hop in range(1, n_hops + 1)]


def _exchange_requests(
    requests: DataFrame,
    service: ShardService,
    shards_per_hop: Sequence[int],
    scratch: ScratchDirectory,
) -> DataFrame:
    """Route requests, already split into ``shards_per_hop[0]`` shards, through each hop and persist the replies."""
    n_shards, *remaining_hops = shards_per_hop
    if not remaining_hops:
        replies = requests.groupBy("shard").applyInArrow(
            lambda rows: answer_requests(rows, service), REPLY_SCHEMA
        )
        return scratch.table(replies)

    relays_per_shard = remaining_hops[-1] // n_shards
    relay_id = F.col("shard") * relays_per_shard + F.pmod(
        F.xxhash64("block"), F.lit(relays_per_shard)
    )
    with ScratchDirectory(scratch.spark) as hop_scratch:
        by_relay = hop_scratch.bucketed_table(
            requests.withColumn("relay", relay_id).repartition("relay"), "relay"
        ).groupBy("relay")
        forwarded = by_relay.applyInArrow(
            lambda rows: relay_requests(rows, service, remaining_hops[0]),
            REQUEST_SCHEMA,
        )
        cogrouped = by_relay.cogroup(
            _exchange_requests(forwarded, service, remaining_hops, hop_scratch).groupBy(
                "block"
            )
        )
        return scratch.table(
            cogrouped.applyInArrow(
                lambda rows, reply_rows: relay_replies(rows, reply_rows, service),
                REPLY_SCHEMA,
            )
        )


def _deserialize_block(
    row: pa.Table | pa.RecordBatch, replies: list[np.ndarray]
) -> Block:
    arrays = [decompress(blob) for blob in row["arrays"][0].as_py()]
    return Block(row["block"][0].as_py(), row["tags"][0].values, arrays, replies)
