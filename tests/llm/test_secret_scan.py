"""Tests for secret scanning. All credentials are fake and grant no access."""

import base64
import hashlib
import random
import re
import uuid

from tests.llm.support import table, write_corpus
from tillhouse.llm import jobs

FAKE_SECRET_KEY = "q7ZxK2vB9mWf4TjR8cYh3LnD"


def find_secrets_by_regex(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (secret_type, *match.span())
        for secret_type, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_assignment_span_includes_keyword_and_requires_min_value_length(
    spark, tmp_path
):
    texts = [
        '😀 Token = "0123456789abcdef"',
        "password=elevenchars",
        "my_apikey:twelve.chars",
    ]
    rows = jobs.secret_spans(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    ).collect()
    assert [row.spans for row in sorted(rows)] == [
        "assign:2:27,hex:11:27",
        "",
        "assign:3:22",
    ]
