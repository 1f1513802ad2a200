"""Text metrics: word counts, repetition, and tokenisation statistics based on public vocabularies."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lauter.llm.hashing import GOLDEN_RATIO_64, hash_spans, hash_windows
from lauter.llm.ragged import RaggedArray, merge_spans, build_struct_array
from lauter.llm.texts import BASIC_PLANE_SIZE, Words, to_code_points
from lauter.llm.tokens import SentencePieceEncoder, TextEncoder

MEASURES_SCHEMA = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, "
    "script: string, chars_per_piece: double, chars_per_token: double, fallback_share: double, token_entropy: double>"
)

NO_SCRIPT = "NONE"

_IS_SYMBOL = np.array([chr(byte) in "#*$%&|<>" for byte in range(256)])
_REPEAT_WORDS = 3


class TextProfiler:
    """Computes the fields of ``MEASURES_SCHEMA`` for each text.

    - ``word_chars``: the number of code points in words, which are delimited by ASCII whitespace.
    - ``n_symbols``: the number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by word trigrams that occur more than once in the text.
    - ``script``: the most common script, taken from the first word of each letter's Unicode name, such as ``LATIN``.
    - ``chars_per_piece``, ``fallback_share`` and ``token_entropy`` (in bits) use a SentencePiece vocabulary with byte
      fallback for out-of-vocabulary text. ``chars_per_token`` uses a second vocabulary and includes whitespace.

    Ratios with a zero denominator are 0.
    """

    def __init__(self, piece_model_path: str, tokenizer_path: str) -> None:
        self._pieces = SentencePieceEncoder(piece_model_path)
        self._tokens = TextEncoder(tokenizer_path)
        letters = [
            letter for letter in map(chr, range(BASIC_PLANE_SIZE)) if letter.isalpha()
        ]
        names, script_ids = np.unique(
            [unicodedata.name(letter).split()[0] for letter in letters],
            return_inverse=True,
        )
        self._script_names = pa.array([NO_SCRIPT, *names.tolist()])
        self._scripts = np.zeros(BASIC_PLANE_SIZE, np.uint8)
        self._scripts[list(map(ord, letters))] = script_ids + 1

    def measure(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts)
        word_starts = RaggedArray(words.starts, words.bounds)
        text_bytes = words.texts
        n_chars = pc.utf8_length(texts).to_numpy()
        word_chars = (
            n_chars
            - text_bytes.lengths
            + word_starts.sum_by_row(words.ends - words.starts)
        )
        pieces = self._pieces.encode(words)
        n_pieces = np.maximum(pieces.lengths, 1)
        return build_struct_array(
            n_words=word_starts.lengths,
            word_chars=word_chars,
            n_symbols=text_bytes.sum_by_row(_IS_SYMBOL[text_bytes.values]),
            n_dup_lines=_count_duplicate_lines(words),
            n_repeat_words=_count_repeated_words(words.hashes()),
            script=self._main_scripts(texts),
            chars_per_piece=word_chars / n_pieces,
            chars_per_token=n_chars / np.maximum(self._tokens.encode(texts).lengths, 1),
            fallback_share=pieces.sum_by_row(self._pieces.is_fallback[pieces.values])
            / n_pieces,
            token_entropy=_compute_entropies(pieces),
        )

    def _main_scripts(self, texts: pa.Array) -> pa.Array:
        code_points = to_code_points(texts.to_pylist())
        scripts = RaggedArray(
            self._scripts.take(code_points.values, mode="clip"), code_points.bounds
        )
        counts = np.array(
            [
                np.bincount(row, minlength=len(self._script_names))
                for row in scripts.rows()
            ]
        )
        counts[:, 0] = 0
        return self._script_names.take(counts.argmax(axis=1))


def _count_duplicate_lines(words: Words) -> np.ndarray:
    texts = words.texts
    newlines = np.flatnonzero(texts.values == ord("\n"))
    starts = np.sort(np.append(texts.bounds[:-1], newlines + 1))
    ends = np.sort(np.append(newlines, texts.bounds[1:]))
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_word], ends[has_word]
    rows = texts.row_of(starts)
    _, first_indices = np.unique(
        _salt_hashes_by_row(hash_spans(texts.values, starts, ends), rows),
        return_index=True,
    )
    return np.bincount(np.delete(rows, first_indices), minlength=texts.n_rows)


def _count_repeated_words(word_hashes: RaggedArray) -> np.ndarray:
    starts = word_hashes.window_starts(_REPEAT_WORDS)
    rows = word_hashes.row_numbers()[starts]
    keys = _salt_hashes_by_row(
        hash_windows(word_hashes.values, _REPEAT_WORDS)[starts], rows
    )
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_repeated = counts[inverse] > 1
    span_starts, span_ends, rows = merge_spans(
        starts[is_repeated], starts[is_repeated] + _REPEAT_WORDS, rows[is_repeated]
    )
    return np.bincount(rows, span_ends - span_starts, word_hashes.n_rows).astype(
        np.int64
    )


def _salt_hashes_by_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return hashes + rows.astype(np.uint64) * GOLDEN_RATIO_64


def _compute_entropies(token_ids: RaggedArray) -> np.ndarray:
    keys, counts = np.unique(
        token_ids.row_numbers() << 32 | token_ids.values, return_counts=True
    )
    probabilities = counts / token_ids.lengths[keys >> 32]
    return np.bincount(
        keys >> 32, probabilities * np.log2(1 / probabilities), token_ids.n_rows
    ).astype(float)
