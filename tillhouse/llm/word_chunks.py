"""Join the words of texts to a vocabulary of any size, with one lookup per distinct word per chunk.

A chunk is a size-bounded batch of whole texts. It is stored as one row, with a `chunk` id and its
distinct `words`, and references each word by its index (`place`) in that array. Only the distinct
words are exploded into rows, and the lookup results are grouped back by chunk.
"""

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from tillhouse.llm.batches import BATCH_BYTES, iter_bounded_batches, split_words
from tillhouse.llm.packing import pack, iter_runs, sort_by_key, unpack

CHUNK_BYTES = 16 * BATCH_BYTES
_BATCHES_AT_ONCE = 100
_MAX_HASHED_WORDS = 1_000_000


def chunk_words(texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Apply `split_words` in bounded batches to reduce peak memory."""
    words, sizes = zip(*map(split_words, iter_bounded_batches(texts)))
    return pa.chunked_array(words), np.concatenate(sizes)


def coded(words: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `words`, returning the distinct words and each word's index into them."""
    encoded = words.combine_chunks().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def join_words(chunks: DataFrame, vocabulary: DataFrame, size: int) -> DataFrame:
    """Left join each (`chunk`, `place`, `word`) to a `vocabulary` of `size` distinct words.

    Each join key has at most one row per chunk. A shuffle hash join avoids sorting the words but
    cannot spill, so it is only hinted when the vocabulary per partition is small.
    """
    num_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if size <= num_partitions * _MAX_HASHED_WORDS:
        vocabulary = vocabulary.hint("shuffle_hash")
    exploded = chunks.select("chunk", posexplode("words").alias("place", "word"))
    return exploded.join(vocabulary, "word", "left")


def map_chunks(
    chunks: DataFrame, lookups: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Call `func` with each row of `chunks` and one array per value column of its `lookups`.

    `lookups` has the columns `chunk` and `place`, followed by non-null, non-negative integer values.
    """
    names = lookups.columns[1:]

    def pack_by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while batch_group := list(islice(batches, _BATCHES_AT_ONCE)):
            rows = pa.Table.from_batches(batch_group)
            chunk_ids, order = sort_by_key(
                rows["chunk"].to_numpy().copy(), np.arange(len(rows))
            )
            columns = {name: rows[name].to_numpy()[order] for name in names}
            yield pa.RecordBatch.from_pylist(
                [
                    {"chunk": chunk_id}
                    | {name: pack(columns[name][run]) for name in names}
                    for chunk_id, run in iter_runs(chunk_ids)
                ]
            )

    def process_chunk(chunk_rows: pa.Table, packed_rows: pa.Table) -> pa.Table:
        word_indices, *columns = (
            np.concatenate(
                [np.arange(0), *map(unpack, packed_rows[name].to_pylist())],
                dtype=np.int64,
            )
            for name in names
        )
        order = np.empty_like(word_indices)
        order[word_indices] = np.arange(len(word_indices))
        (row,) = chunk_rows.to_pylist()
        return func(row, *(column[order] for column in columns))

    packed = lookups.mapInArrow(
        pack_by_chunk, ", ".join(["chunk long", *(f"{n} binary" for n in names)])
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(packed.groupBy("chunk"))
        .applyInArrow(process_chunk, schema)
    )
