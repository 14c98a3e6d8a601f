"""Encode and decode text with a lower-case byte-level BPE tokenizer that uses end-of-word suffixes.

The tokenizer is loaded from a JSON file in the `tokenizers` library's format, and the output matches
that library's. The file is only needed on the driver. No shuffle is required.
"""

import json
import os
import re
import unicodedata
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, normalizers, pre_tokenizers

from tillhouse.llm.batches import (
    BatchFunction,
    sizes_to_offsets,
    map_text_batches,
    make_struct_array,
)
from tillhouse.llm.documents import with_struct_fields
from tillhouse.llm.prefix_bpe import PrefixEncoder

# Bytes of text per batch. Each distinct word is encoded once per batch.
BATCH_BYTES = 4 << 20

# A symbol is a byte value, plus this offset for the last byte of a word.
_WORD_END = 256
_TEXT_PREPROCESSING_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
_NON_LATIN_PATTERN = "[\u0300-\U0010ffff]"


def get_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to `filename` in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class Vocabulary:
    """The parts of a tokenizer file that are sent to the executors."""

    tokens: pa.Array
    encoder: PrefixEncoder
    special_tokens: dict[str, int]
    word_pattern: str

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a tokenizer file. Raises `ValueError` if its configuration is unsupported."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        steps = [
            *(spec["normalizer"] or {}).get("normalizers", []),
            *(spec["pre_tokenizer"] or {}).get("pretokenizers", []),
        ]
        suffix = model.get("end_of_word_suffix")
        options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        unsupported = any(map(model.get, options)) or any(
            t[flag] for t in added_tokens for flag in flags
        )
        if (
            unsupported
            or spec["decoder"]
            or not suffix
            or [s["type"] for s in steps] != _TEXT_PREPROCESSING_STEPS
        ):
            raise ValueError(f"{path} is not a lower-case BPE tokenizer with word ends")

        vocab = model["vocab"]
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        }
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        symbols = [
            char + ending for ending in ("", suffix) for char in _build_byte_alphabet()
        ]
        alphabet = {symbol: vocab[token] for symbol, token in enumerate(symbols)}
        return cls(
            tokens=pa.array(
                [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
            ),
            encoder=PrefixEncoder(
                alphabet, [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
            ),
            special_tokens=special_tokens,
            word_pattern=steps[_TEXT_PREPROCESSING_STEPS.index("Split")]["pattern"][
                "Regex"
            ],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to space-separated tokens, skipping null and unknown ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self.tokens))
        in_vocab[in_vocab] = self.tokens.is_valid().to_numpy(zero_copy_only=False)[
            ids[in_vocab]
        ]
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        offsets -= np.flatnonzero(~in_vocab).searchsorted(offsets)
        token_lists = pa.ListArray.from_arrays(offsets, self.tokens.take(ids[in_vocab]))
        return pc.binary_join(token_lists, " ")


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its own character if visible, otherwise to the next code point from 256."""
    fallback_chars = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in chars
    ]


class _TextEncoder:
    """Encodes batches of texts, splitting on ASCII whitespace into chunks and then into words."""

    def __init__(self, vocabulary: Vocabulary):
        self._encoder = vocabulary.encoder
        self._special = vocabulary.special_tokens
        special_patterns = [
            re.escape(token) for token in sorted(self._special, key=len, reverse=True)
        ]
        self._around_special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._needs_care = "|".join([_NON_LATIN_PATTERN, *special_patterns])
        self._find_words = regex.compile(vocabulary.word_pattern).findall
        self._normaliser = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(
            Regex(vocabulary.word_pattern), "removed", True
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return _encode_distinct_pieces(
            pc.ascii_split_whitespace(texts), self._encode_chunks
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        slow_path_mask = pc.match_substring_regex(chunks, self._needs_care).to_numpy(
            zero_copy_only=False
        )
        words, offsets = [], [0]
        for chunk, use_slow_path in zip(
            chunks.to_numpy(zero_copy_only=False), slow_path_mask.tolist()
        ):
            words += (
                self._words_of(chunk)
                if use_slow_path
                else self._find_words(chunk.lower())
            )
            offsets.append(len(words))
        word_lists = pa.ListArray.from_arrays(offsets, pa.array(words, pa.string()))
        return _encode_distinct_pieces(word_lists, self._encode_words)

    def _words_of(self, chunk: str) -> list[str]:
        """Split an arbitrary chunk into special tokens and normalised words.

        Python is several times faster than `tokenizers` here, but it uses a different Unicode
        version and lowercases capital sigma differently. Affected text falls back to the library.
        """
        words = []
        for part in self._around_special.split(chunk):
            has_unassigned = "Cn" in map(unicodedata.category, part)
            if part in self._special:
                words.append(part)
            elif (
                has_unassigned
                or "Σ" in part
                or not unicodedata.is_normalized("NFC", part)
            ):
                word_spans = self._splitter.pre_tokenize_str(
                    self._normaliser.normalize_str(part)
                )
                words += [word for word, _ in word_spans]
            else:
                words += self._find_words(part.lower())
        return words

    def _encode_words(self, words: pa.Array) -> pa.Array:
        sizes = pc.binary_length(words).to_numpy()
        word_bytes = "".join(words.to_numpy(zero_copy_only=False)).encode()
        symbols = np.frombuffer(word_bytes, np.uint8).astype(np.int16)
        symbols[np.cumsum(sizes) - 1] += _WORD_END
        ids, counts = self._encoder.encode(symbols, sizes)

        bpe_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(counts), ids.astype(np.int32)
        )
        special_lists = pa.array(
            [[token_id] for token_id in self._special.values()], bpe_lists.type
        )
        special_idx = pc.index_in(words, pa.array(list(self._special), pa.string()))
        bpe_idx = np.arange(len(words), dtype=np.int32) + len(special_lists)
        return pa.concat_arrays([special_lists, bpe_lists]).take(
            pc.coalesce(special_idx, bpe_idx)
        )


def _encode_distinct_pieces(
    piece_lists: pa.Array, encode_pieces: BatchFunction
) -> pa.Array:
    """Return the concatenated token ids for each list, encoding each distinct piece only once."""
    pieces = piece_lists.flatten().dictionary_encode()
    ids = encode_pieces(pieces.dictionary).take(pieces.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(piece_lists.offsets), ids.values)


def encode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `ids` with the token ids of `text`. Null or blank text gives an empty list.

    No tokens are added, and there is no truncation or padding. Special tokens that appear literally
    in the text are mapped to their ids.
    """
    ids = map_text_batches(
        "text", "array<int>", lambda: _TextEncoder(vocabulary), BATCH_BYTES
    )
    return df.withColumn("ids", ids)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `decoded` with the raw vocabulary tokens for `ids`, joined by spaces.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return df.withColumn("decoded", arrow_udf(decode_batch, "string")("ids"))


def round_trip(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in a single UDF, avoiding a second JVM-to-Python transfer."""

    def make_batch_fn() -> BatchFunction:
        encoder = _TextEncoder(vocabulary)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return make_struct_array(ids=ids, decoded=vocabulary.decode(ids))

        return encode_and_decode

    result_col = map_text_batches(
        "text", "ids array<int>, decoded string", make_batch_fn, BATCH_BYTES
    )
    return with_struct_fields(df, result_col)
