"""Text scoring with an n-gram language model whose counts are stored in log-frequency Bloom filters.

Tokens are the ASCII-lowercased words of a text, followed by an end token. Unigrams are counted exactly, by their 64-bit
hashes. Higher-order n-grams are far more numerous and take about eleven bits each in a filter.

The model is a table of *shards*, each covering a hash range, and it grows with the corpus: no n-gram is pruned and the
error rate stays constant. A small model is broadcast. For a larger one, the hashes are shuffled to the shards instead,
which gives the same scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from lauter.llm.blocks import BLOCK_BYTES, Blocks, apply_to_groups, apply_to_cogroups
from lauter.llm.hashing import GOLDEN_RATIO_64, hash_windows
from lauter.llm.log_bloom import LogFrequencyCode
from lauter.llm.parcels import (
    MESSAGE_SCHEMA,
    BucketRouter,
    group_by_bucket,
    build_messages,
    build_responses,
    unpack_responses,
)
from lauter.llm.ragged import RaggedArray
from lauter.llm.texts import Words, select_id_and_text, map_text_chunks
from lauter.session import using_defaults
from lauter.storage import materialize

# Hash of the end token, which is also prepended to each text as context for the first word.
_END_TOKEN_HASH = GOLDEN_RATIO_64

# Additive smoothing, applied to every token and to one extra token representing all out-of-vocabulary words.
_PSEUDO_COUNT = 0.1

# Spark's default batch sizes assume short rows. With full documents, batches use up memory that the model needs.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES * 7 // 8),
}

_COUNTS_SCHEMA = f"{MESSAGE_SCHEMA}, n int, counts binary"
_SHARDS_SCHEMA = "n int, bucket int, n_tokens bigint, n_distinct bigint, n_bytes bigint, content binary"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class NgramModel:
    """A trained model. ``shards`` has one row per n-gram order ``n`` and hash ``bucket`` seen in training."""

    shards: DataFrame
    routes: dict[int, BucketRouter]
    code: LogFrequencyCode
    n_tokens: int
    vocabulary_size: int
    n_bytes: int


@dataclass(frozen=True)
class Smoothing:
    """Each order is interpolated with the one below: ``p = w * c(history, token) / c(history) + (1 - w) * p_lower``.

    The weight ``w`` approaches ``most_weight`` as the history count grows, and is half that at ``half_count``.
    """

    most_weight: float = 0.4
    half_count: float = 20.0


def train_ngram_model(
    docs: DataFrame, order: int = 2, code: LogFrequencyCode = LogFrequencyCode()
) -> NgramModel:
    """Train a model by counting the n-grams of up to ``order`` tokens in all texts.

    A null or empty text contributes only the end token. Duplicate rows are each counted.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    max_tokens = (
        select_id_and_text(docs)
        .selectExpr("sum(octet_length(text) div 2 + 2)")
        .first()[0]
        or 0
    )
    # Bloom filter false positives far outnumber 32-bit hash collisions, so only unigrams need 64-bit hashes.
    routers = {
        n: BucketRouter.for_keys(max_tokens, np.uint64 if n == 1 else np.uint32)
        for n in range(1, order + 1)
    }

    def count_ngrams(chunk: pa.Table) -> Iterator[dict]:
        tokens = _tokens(chunk["text"])
        for n, router in routers.items():
            keys, counts = np.unique(_hash_ngrams(tokens, n)[1], return_counts=True)
            yield _build_count_messages(
                n, *router.to_regions(keys), counts.astype(np.uint32)
            )

    def combine_and_forward(relay_messages: pa.Table) -> Iterator[dict]:
        n = relay_messages["n"][0].as_py()
        keys, counts = _sum_counts_by_key(relay_messages, np.uint64, np.uint32)
        yield _build_count_messages(n, *routers[n].to_buckets(keys), counts)

    def build_shard(bucket_messages: pa.Table) -> Iterator[dict]:
        n = bucket_messages["n"][0].as_py()
        keys, counts = _sum_counts_by_key(
            bucket_messages, routers[n].key_type, count_type
        )
        content = (
            keys.tobytes() + counts.tobytes() if n == 1 else code.write(keys, counts)
        )
        stats = {
            "n_tokens": [int(counts.sum())],
            "n_distinct": [len(keys)],
            "n_bytes": [len(content)],
        }
        yield {
            "n": [n],
            "bucket": bucket_messages["bucket"][:1],
            **stats,
            "content": [content],
        }

    messages, count_type = (
        map_text_chunks(docs, count_ngrams, _COUNTS_SCHEMA, BLOCK_BYTES),
        np.uint32,
    )
    if routers[1].region_size > 1:
        messages, count_type = (
            apply_to_groups(
                routers[1].by_relay(messages, "n"), combine_and_forward, _COUNTS_SCHEMA
            ),
            np.uint64,
        )
    shards = _materialize_in_small_batches(
        apply_to_groups(group_by_bucket(messages, "n"), build_shard, _SHARDS_SCHEMA)
    )
    totals = shards.selectExpr(
        "sum(if(n = 1, n_tokens, 0))", "sum(if(n = 1, n_distinct, 0))", "sum(n_bytes)"
    ).first()
    return NgramModel(shards, routers, code, *(total or 0 for total in totals))


def _build_count_messages(
    n: int, destinations: np.ndarray, keys: RaggedArray, counts: np.ndarray
) -> dict:
    messages = build_messages(TaskContext.get().partitionId(), destinations, keys)
    return {
        **messages,
        "n": np.full(keys.n_rows, n),
        "counts": RaggedArray(counts, keys.bounds).to_arrow(),
    }


def _sum_counts_by_key(
    messages: pa.Table, key_type: DTypeLike, count_type: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = np.unique(
        RaggedArray.from_arrow(messages["parcel"], key_type).values, return_inverse=True
    )
    counts = np.zeros(len(keys), np.uint64)
    np.add.at(
        counts,
        inverse,
        RaggedArray.from_arrow(messages["counts"], count_type).values.astype(np.uint64),
    )
    return keys, counts


def score_documents(
    docs: DataFrame,
    model: NgramModel,
    smoothing: Smoothing = Smoothing(),
    broadcast_bytes: int = 192 * 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

    ``score`` is the log10 probability of the whole text, and ``base_score`` is the same using only unigrams. A null or
    empty text is scored as a single end token. A model trained on an empty corpus gives every text probability 1.
    The model is broadcast if its size is at most ``broadcast_bytes``.
    """
    scorer = _Scorer(model, smoothing)
    if model.n_bytes > broadcast_bytes:
        return _score_with_shuffle(docs, model, scorer)
    shard_contents = {
        (row.n, row.bucket): bytes(row.content)
        for row in model.shards.toLocalIterator(True)
    }
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(shard_contents)

    def lookup_counts(n: int, keys: np.ndarray) -> np.ndarray:
        buckets, keys_by_bucket = scorer.routes[n].to_buckets(keys)
        contents = [
            broadcast_shards.value.get((n, bucket)) for bucket in buckets.tolist()
        ]
        return np.concatenate(
            [
                [],
                *(
                    scorer.look_up(n, content, bucket_keys)
                    for content, bucket_keys in zip(contents, keys_by_bucket.rows())
                ),
            ]
        )

    scores = _materialize_in_small_batches(
        map_text_chunks(
            docs,
            lambda chunk: scorer.score(chunk, lookup_counts),
            _SCORES_SCHEMA,
            BLOCK_BYTES,
        )
    )
    broadcast_shards.destroy()
    return scores


def _materialize_in_small_batches(df: DataFrame) -> DataFrame:
    with using_defaults(df.sparkSession, _SMALL_BATCH_CONF):
        return materialize(df)


def _score_with_shuffle(
    docs: DataFrame, model: NgramModel, scorer: _Scorer
) -> DataFrame:
    def score_block(block: pa.Table, responses: pa.Table) -> Iterator[dict]:
        return scorer.score(
            block,
            lambda n, _: unpack_responses(
                responses.filter(pc.equal(responses["n"], n)), float
            ),
        )

    blocks = Blocks(docs)
    responses = [
        _lookup_ngram_counts(blocks, model.shards, scorer, n).withColumn("n", lit(n))
        for n in model.routes
    ]
    return blocks.zip(
        reduce(DataFrame.union, responses).withColumnRenamed("sender", "block"),
        score_block,
        _SCORES_SCHEMA,
    )


def _lookup_ngram_counts(
    blocks: Blocks, shards: DataFrame, scorer: _Scorer, n: int
) -> DataFrame:
    """Return response messages with the model's counts for each block's distinct n-grams."""
    router = scorer.routes[n]
    # If the input is larger than the training corpus, salt requests and replicate shards so each group fits in a task.
    n_salts = -(
        -BucketRouter.for_keys(blocks.n_bytes // 2, router.key_type).n_buckets
        // router.n_buckets
    )

    def build_requests(block: pa.Table) -> Iterator[dict]:
        unique_keys, _ = np.unique(
            _hash_ngrams(_tokens(block["text"]), n)[1], return_counts=True
        )
        yield build_messages(block["block"][0], *router.to_regions(unique_keys))

    def lookup_in_shard(requests: pa.Table, shard: pa.Table) -> Iterator[dict]:
        keys = RaggedArray.from_arrow(requests["parcel"], router.key_type)
        counts = scorer.look_up(
            n, shard["content"][0].as_py() if len(shard) else None, keys.values
        )
        yield build_responses(requests, RaggedArray(counts, keys.bounds))

    def handle_requests(requests: DataFrame) -> DataFrame:
        salted = requests.withColumn("lane", pmod(F.hash("sender"), lit(n_salts)))
        replicas = shards.filter(col("n") == n).withColumn(
            "lane", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        return apply_to_cogroups(
            salted.groupBy("bucket", "lane"),
            replicas.groupBy("bucket", "lane"),
            lookup_in_shard,
            MESSAGE_SCHEMA,
        )

    return replace(router, n_relays=router.n_relays * n_salts).ask(
        blocks.map(build_requests, MESSAGE_SCHEMA), handle_requests, float
    )


class _Scorer:
    """Scoring logic and model parameters sent to each task, excluding the shards."""

    def __init__(self, model: NgramModel, smoothing: Smoothing) -> None:
        self.routes = model.routes
        self._code = model.code
        self._smoothing = smoothing
        self._total = model.n_tokens + _PSEUDO_COUNT * (model.vocabulary_size + 1)

    def look_up(self, n: int, content: bytes | None, keys: np.ndarray) -> np.ndarray:
        if content is None:
            return np.zeros(len(keys))
        if n > 1:
            return self._code.read(content, keys)
        known_keys, counts = np.frombuffer(content, np.uint64).reshape(2, -1)
        indices = np.minimum(np.searchsorted(known_keys, keys), len(known_keys) - 1)
        return np.where(known_keys[indices] == keys, counts[indices], 0.0)

    def score(
        self, texts: pa.Table, lookup_counts: Callable[[int, np.ndarray], np.ndarray]
    ) -> Iterator[dict]:
        """Score ``texts``. ``lookup_counts`` receives an order and the sorted, distinct n-gram hashes of that order."""
        tokens = _tokens(texts["text"])
        first_indices = tokens.bounds[:-1]
        last_indices = tokens.bounds[1:] - 1

        def get_counts_by_token(n: int) -> np.ndarray:
            """Return the count of the n-gram ending at each token, or 0 if too few tokens precede it."""
            ends, keys = _hash_ngrams(tokens, n)
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            token_counts = np.zeros(len(tokens.values))
            token_counts[ends] = lookup_counts(n, unique_keys)[inverse]
            return token_counts

        counts = get_counts_by_token(1)
        n_known = tokens.sum_by_row(counts > 0)
        probs = unigram_probs = (counts + _PSEUDO_COUNT) / self._total
        counts[first_indices] = counts[last_indices]
        for n in range(2, len(self.routes) + 1):
            history_counts = np.roll(counts, 1)
            # An n-gram cannot occur more often than its prefix or suffix. Clamping corrects most Bloom filter errors.
            counts = np.minimum(
                get_counts_by_token(n), np.minimum(history_counts, counts)
            )
            weights = (
                self._smoothing.most_weight
                * history_counts
                / np.maximum(history_counts + self._smoothing.half_count, 1)
            )
            probs = (
                weights * counts / np.maximum(history_counts, 1) + (1 - weights) * probs
            )
        unigram_probs[first_indices] = probs[first_indices] = 1
        yield {
            "doc_id": texts["doc_id"],
            "n_tokens": tokens.lengths - 1,
            "n_known": n_known,
            "base_score": tokens.sum_by_row(np.log10(unigram_probs)),
            "score": tokens.sum_by_row(np.log10(probs)),
        }


def _tokens(texts: pa.ChunkedArray) -> RaggedArray:
    """Return the word hashes of each text, padded with an end token on both sides."""
    words = Words.of(pc.ascii_lower(texts)).hashes()
    padded = np.insert(words.values, np.repeat(words.bounds, 2)[1:-1], _END_TOKEN_HASH)
    return RaggedArray(padded, words.bounds + 2 * np.arange(words.n_rows + 1))


def _hash_ngrams(tokens: RaggedArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the end index and hash of each n-gram. The prepended end token does not count as a unigram."""
    ends = tokens.window_starts(max(n, 2)) + max(n, 2) - 1
    return ends, hash_windows(tokens.values, n)[ends - n + 1]
