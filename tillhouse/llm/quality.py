"""Score document quality using attention over all passages of each document.

The model is fitted on a bounded sample of labelled documents. Scoring requires no shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tillhouse.llm.attention import AttentionModel
from tillhouse.llm.batches import sizes_to_offsets, map_text_batches, make_struct_array
from tillhouse.llm.documents import sample_labelled_documents, with_struct_fields
from tillhouse.llm.passages import (
    NUM_STAT_FEATURES,
    NUM_FEATURES,
    extract_passage_features,
)
from tillhouse.operators.lineage import scratch_space
from tillhouse.settings import SEED


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 8_000,
    max_characters: int = 24_000_000,
    seed: int = SEED,
) -> AttentionModel:
    """Fit a model on the texts in `docs` and the 0/1 `label` column of `labels`, by `doc_id`.

    Samples the full texts of up to `max_documents` ids in random order, skipping any that would
    take the total past `max_characters`. This bounds the sample's memory use, at about 1.5 bytes
    per character. If the sample has only one class, the model scores every text as the smoothed
    mean label; if it is empty, as 0.5.
    """
    with scratch_space(docs.sparkSession) as store:
        sample = store(sample_labelled_documents(docs, labels, label, max_documents))
        draws, remaining_chars = [], max_characters
        for draw, length in sorted(sample.select("draw", F.length("text")).collect()):
            if length <= remaining_chars:
                draws.append(draw)
                remaining_chars -= length
        selected = docs.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(draws, "int64")})
        )
        bags = sample.join(broadcast(selected), "draw").select(
            "draw",
            "label",
            map_text_batches("text", "array<float>", lambda: _build_feature_bags).alias(
                "bag"
            ),
        )
        table = bags.toArrow().sort_by("draw")

    features = pc.list_flatten(table["bag"]).to_numpy().reshape(-1, NUM_FEATURES)
    sizes = pc.list_value_length(table["bag"]).to_numpy() // NUM_FEATURES
    return AttentionModel.fit(
        features, sizes, table["label"].to_numpy(), NUM_STAT_FEATURES, seed
    )


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add or replace `score` (the probability of label 1) and per-passage `attention` weights.

    The score depends only on the full text, so identical texts get identical scores. Null text is
    scored as an empty string.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features, sizes = extract_passage_features(texts)
        result = model.apply(features, sizes)
        attention = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), result.attention.astype(np.float32)
        )
        # Round because the last digits of a matrix product depend on how the rows are batched.
        return make_struct_array(score=result.scores.round(9), attention=attention)

    scores = map_text_batches(
        "text", "score double, attention array<float>", lambda: score_batch
    )
    return with_struct_fields(docs, scores)


def _build_feature_bags(texts: pa.Array) -> pa.Array:
    features, sizes = extract_passage_features(texts)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes * NUM_FEATURES), features.ravel()
    )
