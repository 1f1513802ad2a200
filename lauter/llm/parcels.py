"""Batched shuffling of one hash per corpus word, at a few bytes per hash.

One row per hash would be several times the size of the text. Instead, each *sender* sorts and deduplicates its hashes,
and sends one message with a binary payload (``parcel``) to each *bucket*, a range of hash values. Even a hot key is
sent only once per sender. A response has one value per hash, in request order, so positions are never shuffled.

With millions of buckets, each message would again hold only about one hash. In that case messages are sent to *regions*
of buckets, where *relays* combine the messages of many senders and forward them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod, xxhash64

from lauter.llm.blocks import Blocks, apply_to_groups, apply_to_cogroups
from lauter.llm.ragged import RaggedArray
from lauter.session import shuffle_partitions

MESSAGE_SCHEMA = "sender bigint, bucket int, parcel binary"

# Approximate upper bound on the number of hashes sent to a bucket or relay.
KEYS_PER_BUCKET = 2**21

# With this many buckets, a block still has about twenty hashes per bucket.
MAX_DIRECT_BUCKETS = 2**15


@dataclass(frozen=True)
class BucketRouter:
    """Routes hashes to ``n_buckets`` buckets, directly if ``region_size`` is 1 and through relays otherwise.

    The high bits of a hash determine its bucket. With ``np.uint32`` as ``key_type``, the bucket receives only the low
    bits, and at most one hash in 2,000 collides with another.
    """

    n_buckets: int
    region_size: int
    n_relays: int
    key_type: DTypeLike

    @classmethod
    def for_keys(cls, max_keys: int, key_type: DTypeLike) -> BucketRouter:
        n_buckets = max_keys // KEYS_PER_BUCKET + 1
        region_size = 1 if n_buckets <= MAX_DIRECT_BUCKETS else math.isqrt(n_buckets)
        return cls(n_buckets, region_size, region_size, key_type)

    def to_buckets(self, keys: np.ndarray) -> tuple[np.ndarray, RaggedArray]:
        """Partition sorted hashes by bucket, returning the bucket ids and one row of hashes for each."""
        return _split_by_destination(keys.astype(self.key_type), self._buckets(keys))

    def to_regions(self, keys: np.ndarray) -> tuple[np.ndarray, RaggedArray]:
        """Like :meth:`to_buckets`, but for the first hop. Relays need untruncated hashes."""
        return (
            self.to_buckets(keys)
            if self.region_size == 1
            else _split_by_destination(keys, self._buckets(keys) // self.region_size)
        )

    def by_relay(self, messages: DataFrame, *extra_keys: str) -> GroupedData:
        """Group region messages by relay. Each region's senders are hash-partitioned across its ``n_relays``."""
        relay = col("bucket").cast("bigint") * self.n_relays + pmod(
            xxhash64("sender"), lit(self.n_relays)
        )
        return messages.withColumn("relay", relay).groupBy("relay", *extra_keys)

    def ask(
        self,
        requests: DataFrame,
        handler: Callable[[DataFrame], DataFrame],
        response_type: DTypeLike,
    ) -> DataFrame:
        """Route region-addressed ``requests`` to their buckets, apply ``handler`` and return the responses."""
        if self.region_size == 1:
            return handler(requests)

        def forward_requests(relay_requests: pa.Table) -> Iterator[dict]:
            keys = np.sort(
                RaggedArray.from_arrow(relay_requests["parcel"], np.uint64).values
            )
            yield build_messages(relay_requests["relay"][0], *self.to_buckets(keys))

        def forward_responses(
            relay_requests: pa.Table, relay_responses: pa.Table
        ) -> Iterator[dict]:
            keys = RaggedArray.from_arrow(relay_requests["parcel"], np.uint64)
            values = np.empty(len(keys.values), response_type)
            values[np.argsort(keys.values)] = unpack_responses(
                relay_responses, response_type
            )
            yield build_responses(relay_requests, RaggedArray(values, keys.bounds))

        responses = handler(
            apply_to_groups(self.by_relay(requests), forward_requests, MESSAGE_SCHEMA)
        )
        return apply_to_cogroups(
            self.by_relay(requests),
            responses.groupBy("sender"),
            forward_responses,
            MESSAGE_SCHEMA,
        )

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys >> np.uint64(32)) * np.uint64(self.n_buckets) >> np.uint64(32)
        ).astype(np.int64)


def _split_by_destination(
    keys: np.ndarray, destinations: np.ndarray
) -> tuple[np.ndarray, RaggedArray]:
    starts = np.flatnonzero(np.diff(destinations, prepend=-1))
    return destinations[starts], RaggedArray(keys, np.append(starts, len(keys)))


def build_messages(
    sender: pa.Scalar | int, destinations: np.ndarray, payloads: RaggedArray
) -> dict:
    return {
        "sender": pa.repeat(sender, len(destinations)),
        "bucket": destinations,
        "parcel": payloads.to_arrow(),
    }


def build_responses(requests: pa.Table, payloads: RaggedArray) -> dict:
    return {
        "sender": requests["sender"],
        "bucket": requests["bucket"],
        "parcel": payloads.to_arrow(),
    }


def unpack_responses(responses: pa.Table, response_type: DTypeLike) -> np.ndarray:
    """Return all response values for one sender, in the order of its sorted hashes."""
    return RaggedArray.from_arrow(
        responses.sort_by("bucket")["parcel"], response_type
    ).values


def group_by_bucket(messages: DataFrame, *extra_keys: str) -> GroupedData:
    """Group messages by bucket. Buckets are few and equally sized, so they are partitioned round-robin, not by hash."""
    return messages.repartitionById(
        shuffle_partitions(messages.sparkSession), "bucket"
    ).groupBy("bucket", *extra_keys)


class RepeatLookup(Protocol):
    """A block's keys to check for duplicates, and the callback that handles the result."""

    keys: np.ndarray

    def conclude(self, is_repeated: np.ndarray) -> Iterable[dict]:
        """Build result rows from a mask of which ``keys`` occur more than once, in this block or across blocks."""


def lookup_repeated_keys(
    blocks: Blocks,
    side_input: DataFrame,
    lookup_factory: Callable[[pa.Table, pa.Table], RepeatLookup],
    schema: str,
    router: BucketRouter,
) -> DataFrame:
    """Find which keys of each block are repeated, and return the rows from each lookup's ``conclude``.

    ``lookup_factory`` is called twice with each block and its ``side_input`` rows, to build the requests and to process
    the responses. It must produce the same keys both times.
    """

    def build_requests(block: pa.Table, side_rows: pa.Table) -> Iterator[dict]:
        unique_keys, _ = np.unique(
            lookup_factory(block, side_rows).keys, return_counts=True
        )
        yield build_messages(block["block"][0], *router.to_regions(unique_keys))

    def flag_repeated_keys(bucket_requests: pa.Table) -> Iterator[dict]:
        keys = RaggedArray.from_arrow(bucket_requests["parcel"], router.key_type)
        _, inverse, counts = np.unique(
            keys.values, return_inverse=True, return_counts=True
        )
        yield build_responses(
            bucket_requests, RaggedArray((counts > 1)[inverse], keys.bounds)
        )

    def process_responses(block: pa.Table, block_inputs: pa.Table) -> Iterable[dict]:
        lookup = lookup_factory(
            block, block_inputs.filter(block_inputs["bucket"].is_null())
        )
        in_other_block = unpack_responses(
            block_inputs.filter(block_inputs["bucket"].is_valid()), bool
        )
        _, inverse, counts = np.unique(
            lookup.keys, return_inverse=True, return_counts=True
        )
        return lookup.conclude((in_other_block | (counts > 1))[inverse])

    requests = blocks.zip(side_input, build_requests, MESSAGE_SCHEMA)
    responses = router.ask(
        requests,
        lambda messages: apply_to_groups(
            group_by_bucket(messages), flag_repeated_keys, MESSAGE_SCHEMA
        ),
        bool,
    )
    block_inputs = side_input.unionByName(
        responses.withColumnRenamed("sender", "block"), allowMissingColumns=True
    )
    return blocks.zip(block_inputs, process_responses, schema)
