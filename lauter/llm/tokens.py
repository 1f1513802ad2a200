"""Encode texts as token ids using a public vocabulary.

An encoder is loaded from a file on the driver and then broadcast, so executors do not need a copy of the file. It
tokenizes each distinct word once and caches the frequent ones.
"""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from lauter.llm.memo import WordCache
from lauter.llm.ragged import RaggedArray, lengths_to_bounds
from lauter.llm.texts import SPACE, Words

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Encoders use large chunks to amortize the fixed per-chunk cost of the word cache lookup.
ENCODER_CHUNK_BYTES = 4 * 2**20

# The dtype of token ids packed into a binary column.
ID_TYPE = np.dtype("<u4")

_CHUNKS_PER_STRING = 64

_WORD_DELIMITERS = " \n.,;:!?"
_IS_WORD_DELIMITER = np.array([chr(byte) in _WORD_DELIMITERS for byte in range(256)])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def vocabulary_path(file_name: str) -> str:
    """Return the path of ``file_name`` in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


class TextEncoder:
    """Produces the same ids as running the ``tokenizers`` library on whole texts, without adding special tokens.

    A byte-level tokenizer never merges across word boundaries, so texts are split at those boundaries and only the
    distinct chunks are encoded. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._can_cut = _splits_on_word_boundaries(json.loads(self._definition))

    def encode(
        self, column: pa.Array | pa.ChunkedArray, end_id: int | None = None
    ) -> RaggedArray:
        """Return one row of token ids per text, with ``end_id`` appended if given."""
        texts = RaggedArray.from_arrow(column)
        if self._can_cut:
            is_boundary = _word_boundary_mask(texts.values)
            is_boundary[texts.bounds] = True
            offsets = np.flatnonzero(is_boundary)
            ids = _token_ids_by_text(
                self._memo,
                RaggedArray(texts.values, offsets).to_arrow(),
                np.searchsorted(offsets, texts.bounds),
            )
        else:
            ids = self._encode_whole(texts)
        if end_id is None:
            return ids
        return RaggedArray(
            np.insert(ids.values, ids.bounds[1:], end_id),
            ids.bounds + np.arange(ids.n_rows + 1),
        )

    def _encode_whole(self, texts: RaggedArray) -> RaggedArray:
        strings = texts.to_arrow().cast(pa.large_string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return RaggedArray(ids.values.to_numpy(), ids.offsets.to_numpy())

    def _encode_chunks(self, column: pa.Array) -> pa.LargeListArray:
        """Concatenate chunks for faster encoding, then split the ids back into chunks using token byte lengths."""
        chunks = RaggedArray.from_arrow(column)
        split_mask = ~_word_boundary_mask(chunks.values)[chunks.bounds]
        split_mask[::_CHUNKS_PER_STRING] = True
        ids = self._encode_whole(
            RaggedArray(chunks.values, chunks.bounds[split_mask])
        ).values
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), chunks.bounds),
            ids,
        )

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary stores one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return lengths

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_chunks)


class SentencePieceEncoder:
    """Encodes texts word by word with a SentencePiece model, ignoring differences in whitespace between words."""

    def __init__(self, path: str) -> None:
        self._model = Path(path).read_bytes()

    def encode(self, words: Words) -> RaggedArray:
        """Return one row of token ids per text."""
        return _token_ids_by_text(self._memo, words.to_arrow(), words.bounds)

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """Mask of the ids that represent out-of-vocabulary characters (byte fallback or unknown tokens)."""
        model = self._processor
        return np.array(
            [
                model.is_byte(piece) or model.is_unknown(piece)
                for piece in range(model.vocab_size())
            ]
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        ids = self._processor.encode(
            words.cast(pa.large_string()).to_pylist(), num_threads=1
        )
        return pa.array(ids, pa.large_list(pa.uint32()))

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)


def _token_ids_by_text(
    cache: WordCache, chunks: pa.LargeBinaryArray, chunk_bounds: np.ndarray
) -> RaggedArray:
    cached_ids, indices = cache.look_up(chunks)
    ids = cached_ids.take(indices)
    return RaggedArray(ids.values.to_numpy(), ids.offsets.to_numpy()[chunk_bounds])


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed word boundaries over all offsets in UTF-8 ``data``, including the end offset.

    A boundary is a space or newline after a visible character, or a punctuation delimiter after an ASCII letter.
    """
    positions = np.flatnonzero(_IS_WORD_DELIMITER[data])
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    third_last, second_last, last = (padded[positions + offset] for offset in range(3))
    # Non-ASCII whitespace has a UTF-8 lead byte of C2 or E1 to E3.
    maybe_whitespace = (last >= 0x80) & (
        (second_last == 0xC2) | ((third_last >= 0xE1) & (third_last <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        data[positions] <= SPACE, (last > SPACE) & ~maybe_whitespace, _IS_LETTER[last]
    )
    return is_boundary


def _splits_on_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens_are_safe = all(
        token["content"].isascii()
        and set(token["content"]).isdisjoint(_WORD_DELIMITERS)
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            byte in model["vocab"]
            for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and added_tokens_are_safe
    )
