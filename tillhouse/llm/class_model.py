"""Class-based bigram language model (Brown et al., 1992).

A word's probability is P(class | previous class) * P(word | class). Both estimates use add-one
smoothing, and each class reserves one extra count for out-of-vocabulary (OOV) words.

Classes are learned by exchange clustering over units. A word with at least `MIN_UNIT_COUNT`
occurrences is its own unit, and rarer words are grouped by suffix. As a result every word,
including OOV words, has a class, and every bigram in the corpus is counted.

Per-word counts and classes are stored in a vocabulary table that grows with the corpus. For
scoring, the most frequent words are broadcast to all tasks and the rest are looked up with a join.
This split affects performance but not the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    right,
    struct,
    zeroifnull,
)

from tillhouse.llm.batches import (
    iter_bounded_batches,
    sizes_to_offsets,
    map_text_batches,
    sizes_to_segment_ids,
    make_struct_array,
    sanitize_text,
)
from tillhouse.llm.documents import flatten_structs
from tillhouse.llm.exchange import (
    BOUNDARY,
    PAIR_COUNTS_SCHEMA,
    BlockLayout,
    exchange_classes,
)
from tillhouse.llm.packing import LARGE_ROW_PARQUET_OPTIONS, pack, unpack
from tillhouse.llm.word_chunks import (
    CHUNK_BYTES,
    chunk_words,
    coded,
    join_words,
    map_chunks,
)
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.lineage import Store, scratch_space, scratch_table
from tillhouse.operators.ordering import with_surrogate_key

SUFFIX_LENGTH = 3
# Minimum count for a word or suffix to be its own unit; below this its class would overfit.
MIN_UNIT_COUNT = 10
_MAX_BROADCAST_WORD_BYTES = 64
_PAIRS_AT_ONCE = 1 << 22
_CHUNKS_SCHEMA = "words array<string>, uses array<long>, run binary"
# Placeholder class for a word that was not broadcast, until the vocabulary join resolves it.
_PENDING = -1


@dataclass(frozen=True)
class ClassTables:
    """The model's size-bounded lookup tables, which are broadcast to every task.

    `log_steps[a, b]` is the log10 of P(class b | class a) divided by the total smoothed count of
    class b. A word seen n times has a smoothed count of n + 1.
    """

    log_steps: np.ndarray
    common_words: pa.Array
    common_counts: np.ndarray
    common_classes: np.ndarray

    def partial_scores(self, texts: pa.Array) -> pa.Array:
        """Compute each text's partial scores, omitting the terms that depend on rare words.

        The texts form one chunk. Its first row (`position` 0) holds the chunk's distinct
        `rare_words` and its `rare_uses`: the rare word count per text, followed by the word index,
        previous class and next class of each occurrence.
        """
        words, sizes = chunk_words(texts)
        word_ids = pc.index_in(words, self.common_words)
        rare_words, rare_word_ids = coded(words.filter(word_ids.is_null()))
        num_common = len(self.common_words)
        offsets = sizes_to_offsets(sizes + 1)
        word_ids = _insert_boundaries(
            word_ids.fill_null(num_common).to_numpy(), sizes, num_common + 1
        )
        log_counts = np.log10(np.append(self.common_counts, [0, 0]) + 1)
        log_count_sums = np.add.reduceat(log_counts.take(word_ids), offsets[:-1])

        class_ids = (
            np.append(self.common_classes, [_PENDING, BOUNDARY])
            .astype(np.int32)
            .take(word_ids)
        )
        # Transitions to or from a pending class index the zero-padded last row or column.
        log_transitions = np.pad(self.log_steps, (0, 1))[class_ids[:-1], class_ids[1:]]
        rare_pos = np.flatnonzero(class_ids == _PENDING)
        rare_sizes = np.diff(rare_pos.searchsorted(offsets))
        rare_uses = (
            rare_sizes,
            rare_word_ids,
            class_ids[rare_pos - 1] - _PENDING,
            class_ids[rare_pos + 1] - _PENDING,
        )
        return make_struct_array(
            words=sizes,
            log_steps=np.add.reduceat(log_transitions, offsets[:-1]),
            log_slots=log_count_sums,
            known=sizes - rare_sizes,
            position=np.arange(len(texts)),
            rare_words=_pack_into_first_row(rare_words, len(texts)),
            rare_uses=_pack_into_first_row(pa.array(map(pack, rare_uses)), len(texts)),
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: corpus totals and a `vocabulary` of `word`, count (`uses`) and `class`.

    An OOV word takes the `class` of its suffix in `endings`, falling back to `other_class`.
    """

    vocabulary: DataFrame
    endings: DataFrame
    other_class: int
    texts: int
    words: int
    distinct_words: int
    tables: ClassTables


def fit_class_model(
    docs: DataFrame,
    classes: int = 48,
    common_words: int = 200_000,
    words_per_block: int = 4_000_000,
) -> ClassModel:
    """Fit on the full `text` of `docs`. Null is treated as empty, and duplicate rows all count.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. `common_words` caps the number
    of broadcast words. Clustering uses one block of units for every `words_per_block` words in the
    corpus. Empty input produces a uniform model.
    """
    texts = docs.select(sanitize_text("text").alias("text"))
    with scratch_space(docs.sparkSession, **LARGE_ROW_PARQUET_OPTIONS) as store:
        with scratch_space(
            docs.sparkSession, **LARGE_ROW_PARQUET_OPTIONS
        ) as store_chunks:
            chunks = texts.mapInArrow(_encode_chunks, _CHUNKS_SCHEMA)
            chunks = store_chunks(
                chunks.withColumn("chunk", monotonically_increasing_id())
            )
            word_counts = chunks.select(inline(arrays_zip("words", "uses"))).toDF(
                "word", "uses"
            )
            word_counts = store(
                word_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
            )
            totals = word_counts.agg(count("*"), coalesce(F.sum("uses"), lit(0)))
            vocab_size, total_words = totals.first()

            word_units, suffixes, fallback_unit = _assign_units(word_counts, store)
            layout = BlockLayout(
                fallback_unit + 1,
                min(total_words // words_per_block + 1, fallback_unit),
            )
            word_lookup = join_words(chunks, word_units, vocab_size)
            bigram_counts = store(_count_unit_bigrams(chunks, word_lookup, layout))
        unit_classes, transition_counts = exchange_classes(
            bigram_counts, layout, classes
        )
        vocabulary = scratch_table(
            skew_safe_join(word_units, unit_classes, "unit").drop("unit")
        )
        suffixes = scratch_table(suffixes.join(unit_classes, "unit").drop("unit"))
    fallback_class = unit_classes.filter(col("unit") == fallback_unit).first()["class"]

    class_counts = transition_counts.sum(axis=1)
    class_vocab_sizes = dict(vocabulary.groupBy("class").count().collect())
    smoothed_totals = (
        class_counts
        + [class_vocab_sizes.get(class_id, 0) for class_id in range(classes + 1)]
        + 1
    )
    smoothed_totals[BOUNDARY] = 1
    log_transitions = np.log10(
        (transition_counts + 1)
        / (class_counts[:, None] + classes + 1)
        / smoothed_totals
    )

    common_vocab = vocabulary.filter(
        _is_common_word(vocabulary, common_words)
    ).toArrow()
    counts_and_classes = (common_vocab[name].to_numpy() for name in ("uses", "class"))
    tables = ClassTables(
        log_transitions, common_vocab["word"].combine_chunks(), *counts_and_classes
    )
    return ClassModel(
        vocabulary,
        suffixes,
        fallback_class,
        int(class_counts[BOUNDARY]),
        total_words,
        vocab_size,
        tables,
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Replace `text` with scores computed over all of its words plus an end-of-text token.

    Adds `n_tokens`, `n_known` (tokens seen in training), `score` (the log10 probability of the
    text), `perplexity` and `base_score` (the log10 probability under an add-one unigram baseline
    with one extra count for OOV tokens). A null or blank text has only the end-of-text token.
    Duplicate rows are each scored. Other columns are preserved unless their names collide.
    """
    tables = model.tables
    partial_schema = (
        "words long, log_steps double, log_slots double, known long,"
        " position long, rare_words array<string>, rare_uses array<binary>"
    )
    partial_scores = map_text_batches(
        "text", partial_schema, lambda: tables.partial_scores, CHUNK_BYTES
    )
    row = struct("*").withField("text", lit(""))
    docs_with_ids = docs.select(
        row.alias("row"),
        monotonically_increasing_id().alias("number"),
        partial_scores.alias("partial"),
    )
    rows = scratch_table(docs_with_ids.select("row", "number", "partial.*"))
    rare_scores = _score_rare_words(rows, model)

    num_tokens = col("words") + 1
    num_known = col("known") + coalesce("rare_known", lit(0)) + min(model.texts, 1)
    log_count_sum = col("log_slots") + coalesce("rare_slots", lit(0.0))
    score = col("log_steps") + coalesce("rare_steps", lit(0.0)) + log_count_sum
    smoothed_total = (
        model.words + model.texts + model.distinct_words + min(model.texts, 1) + 1
    )
    base_score = (
        log_count_sum
        + math.log10(model.texts + 1)
        - num_tokens * math.log10(smoothed_total)
    )
    metrics = struct(
        num_tokens.alias("n_tokens"),
        num_known.alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / num_tokens).alias("perplexity"),
    )
    scored = rows.join(rare_scores, "number", "left").select(
        "row", metrics.alias("added")
    )
    return flatten_structs(scored).drop("text")


def _score_rare_words(rows: DataFrame, model: ClassModel) -> DataFrame:
    """Sum the rare word contributions to each row's known count, log counts and transitions."""
    chunks = rows.filter(col("position") == 0).select(
        col("number").alias("chunk"), col("rare_words").alias("words"), "rare_uses"
    )
    word_lookup = join_words(chunks, model.vocabulary, model.distinct_words)
    word_lookup = skew_safe_join(
        word_lookup.withColumn("ending", _word_suffix()).drop("word"),
        model.endings.withColumnRenamed("class", "by_ending"),
        "ending",
        how="left",
    ).select(
        "chunk",
        "place",
        zeroifnull("uses").alias("uses"),
        coalesce("class", "by_ending", lit(model.other_class)).alias("class"),
    )
    log_transitions = np.pad(model.tables.log_steps, (0, 1))

    def score_chunk(chunk: dict, counts: np.ndarray, classes: np.ndarray) -> pa.Table:
        sizes, word_ids, *neighbours = (
            unpack(packed).astype(np.int64) for packed in chunk["rare_uses"]
        )
        prev_classes, next_classes = (neighbour + _PENDING for neighbour in neighbours)
        text_ids = sizes_to_segment_ids(sizes)
        counts = counts[word_ids]
        word_classes = classes[word_ids]
        # Attribute a transition between two rare words to the first, so it is counted once.
        next_classes = np.where(
            next_classes == _PENDING, np.roll(word_classes, -1), next_classes
        )
        transition_scores = (
            log_transitions[prev_classes, word_classes]
            + log_transitions[word_classes, next_classes]
        )
        totals = dict(
            number=chunk["chunk"] + np.arange(len(sizes)),
            rare_known=np.bincount(text_ids[counts > 0], minlength=len(sizes)),
            rare_slots=np.bincount(text_ids, np.log10(counts + 1), len(sizes)).astype(
                float
            ),
            rare_steps=np.bincount(text_ids, transition_scores, len(sizes)).astype(
                float
            ),
        )
        return pa.table(totals)

    output_schema = "number long, rare_known long, rare_slots double, rare_steps double"
    return map_chunks(chunks.drop("words"), word_lookup, score_chunk, output_schema)


def _encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode chunks of texts into `_CHUNKS_SCHEMA` rows.

    `run` holds each token's index in `words`, with `len(words)` marking text boundaries.
    """
    for batch in batches:
        for texts in iter_bounded_batches(batch["text"], CHUNK_BYTES):
            words, sizes = chunk_words(texts)
            words, word_ids = coded(words)
            columns = dict(
                words=_pack_into_first_row(words, 1),
                uses=_pack_into_first_row(pa.array(np.bincount(word_ids)), 1),
                run=[pack(_insert_boundaries(word_ids, sizes, len(words)))],
            )
            yield pa.record_batch(columns)


def _is_common_word(vocabulary: DataFrame, limit: int) -> Column:
    """Match up to `limit` of the most frequent short words, keeping or dropping ties together."""
    is_short = octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
    histogram = vocabulary.filter(is_short).groupBy("uses").count()
    histogram = histogram.orderBy(desc("uses")).limit(limit + 1).toArrow()
    excluded_counts = histogram["uses"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    return is_short & (col("uses") > int(excluded_counts.max(initial=0)))


def _assign_units(
    word_counts: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame, int]:
    """Return the `unit` of each word, the `unit` of each frequent suffix, and the fallback unit.

    Unit ids follow the boundary id in descending order of frequency, with the fallback unit last.
    """
    is_frequent = col("uses") >= MIN_UNIT_COUNT
    rare_words = word_counts.filter(~is_frequent).withColumn("ending", _word_suffix())
    suffixes = rare_words.groupBy("ending").agg(F.sum("uses").alias("uses"))
    units = store(
        word_counts.unionByName(suffixes, allowMissingColumns=True).filter(is_frequent)
    )
    units = with_surrogate_key(
        units, "unit", [desc("uses"), "word", "ending"], store=store
    )
    fallback_unit = units.count() + 1

    suffixes = units.select("ending", "unit").dropna()
    rare_words = skew_safe_join(rare_words, suffixes, "ending", how="left").fillna(
        {"unit": fallback_unit}
    )
    word_units = units.dropna(subset="word").unionByName(rare_words).drop("ending")
    return store(word_units), suffixes, fallback_unit


def _count_unit_bigrams(
    chunks: DataFrame, word_lookup: DataFrame, layout: BlockLayout
) -> DataFrame:
    """Count bigrams as `PAIR_COUNTS_SCHEMA` rows, given each word's `unit` in `word_lookup`."""

    def count_bigrams(chunk: dict, units: np.ndarray) -> pa.Table:
        units = np.append(units, BOUNDARY).astype(np.min_scalar_type(layout.units))
        sequence = units.take(unpack(chunk["run"]))
        segments = (
            sequence[i : i + _PAIRS_AT_ONCE + 1]
            for i in range(0, len(sequence), _PAIRS_AT_ONCE)
        )
        batches = (
            batch
            for segment in segments
            for batch in layout.count_pairs(segment[:-1], segment[1:])
        )
        return pa.Table.from_batches(batches)

    sequences = chunks.select("chunk", "run")
    units = word_lookup.select("chunk", "place", "unit")
    return map_chunks(sequences, units, count_bigrams, PAIR_COUNTS_SCHEMA)


def _word_suffix() -> Column:
    return right("word", lit(SUFFIX_LENGTH))


def _insert_boundaries(
    values: np.ndarray, sizes: np.ndarray, boundary: int
) -> np.ndarray:
    """Insert `boundary` before, between and after consecutive texts of the given sizes."""
    return np.insert(values, sizes_to_offsets(sizes), boundary)


def _pack_into_first_row(values: pa.Array, rows: int) -> pa.Array:
    """Build a list array of length `rows`, with all values in the first list and the rest empty."""
    return pa.ListArray.from_arrays(np.append(0, np.full(rows, len(values))), values)
