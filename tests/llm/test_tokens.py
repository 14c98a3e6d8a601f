import random
import sys
import unicodedata
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import create_df
from tillhouse.llm.jobs import TOKENIZER_FILE
from tillhouse.llm.prefix_bpe import SHORT_WORD_THRESHOLD, PrefixEncoder
from tillhouse.llm.tokens import (
    Vocabulary,
    decode,
    encode,
    round_trip,
    get_tokenizer_path,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(get_tokenizer_path(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER_FILE)))


def reference_bpe_encode(
    symbols: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    ranks = {
        (left, right): (rank, merged)
        for rank, (left, right, merged) in enumerate(merges)
    }
    tokens = list(symbols)
    while candidates := [
        (ranks[p], n) for n, p in enumerate(pairwise(tokens)) if p in ranks
    ]:
        (_, merged), index = min(candidates)
        tokens[index : index + 2] = [merged]
    return tokens


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_prefix_encoder_matches_reference_bpe_on_random_vocabularies(letters):
    rng = random.Random(letters)
    for _ in range(40):
        pairs = {}
        while len(pairs) < 40:
            vocab_size = letters + len(pairs)
            pairs.setdefault(
                tuple(int(vocab_size * rng.random() ** 2) for _ in "lr"), vocab_size
            )
        merges = [(*pair, merged) for pair, merged in pairs.items()]
        encoder = PrefixEncoder({n: n for n in range(letters)}, merges)
        sizes = np.array(
            [
                *range(40),
                SHORT_WORD_THRESHOLD,
                SHORT_WORD_THRESHOLD + 1,
                3,
                2 * SHORT_WORD_THRESHOLD,
            ]
        )
        words = [rng.choices(range(letters), k=size) for size in sizes]
        ids, counts = encoder.encode(np.array(sum(words, [])), sizes)
        actual = [word_ids.tolist() for word_ids in np.split(ids, counts.cumsum()[:-1])]
        assert actual == [reference_bpe_encode(word, merges) for word in words]


def test_round_trip_matches_tokenizers_library(spark, vocabulary, library):
    rng = random.Random(3)
    characters = [chr(code) for code in range(sys.maxunicode + 1)]
    step_by_category = {"Cn": 40, "Co": 500, "Lo": 10, "Cs": 0}
    sampled = [
        char
        for char in characters
        if (step := step_by_category.get(unicodedata.category(char), 1))
        and ord(char) % step == 0
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "It's 2024! They'LL pay $3.50...'s</w> a</w>",
        "<|startoftext|>Hi<|endoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
        "a" * 20_001,
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=20_000)),
        generate_text(rng, 100_000),
        *(
            " ".join(f"a{char}b !{char}?" for char in sampled[start : start + 10])
            for start in range(0, len(sampled), 10)
        ),
    ]
    actual = round_trip(documents(spark, texts), vocabulary).orderBy("doc_id").toArrow()
    encodings = library.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    expected_ids = [encoding.ids for encoding in encodings]
    assert actual["ids"].to_pylist() == expected_ids
    assert actual["decoded"].to_pylist() == library.decode_batch(
        expected_ids, skip_special_tokens=False
    )


def test_handles_duplicate_rows_and_conflicting_columns(spark, vocabulary):
    docs = with_conflicting_columns(table(spark, "documents", [(None, "A cat")] * 2))
    for result in (
        decode(encode(docs, vocabulary), vocabulary),
        round_trip(docs, vocabulary),
    ):
        rows = result.select("doc_id", "ids", "decoded", "`a.b`").collect()
        assert rows == [(None, [320, 2368], "a</w> cat</w>", "extra")] * 2


def test_decode_skips_invalid_token_ids(spark, vocabulary):
    df = create_df(
        spark, "ids array<int>", [(None,), ([],), ([None, -1, 320, 10**6, 49407],)]
    )
    decoded = [row.decoded for row in decode(df.coalesce(1), vocabulary).collect()]
    assert decoded == ["", "", "a</w> <|endoftext|>"]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.load(get_tokenizer_path("byte_bpe_50k.json"))
