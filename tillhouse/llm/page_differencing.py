"""Extract the main text of web pages by diffing each against its nearest neighbour on the site.

Pages with similar paths share a template. Paths are sorted within each host, each page is aligned
with an adjacent page by the longest common subsequence of their lines, and the shared lines are
removed as boilerplate.

A two-page diff is not always right: adverts and menus may vary between pages, and articles may
quote the same paragraph. Explicit markup on a line therefore takes precedence over the diff.

The sort runs on line hashes and is distributed across tasks, so it handles hosts of any size. The
texts are shuffled once, in compressed form.
"""

from collections.abc import Sequence
from os.path import commonprefix

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    size,
    struct,
)

from tillhouse.llm.alignment import longest_common_subsequence
from tillhouse.llm.batches import map_text_batches
from tillhouse.llm.documents import quoted_col, flatten_structs
from tillhouse.llm.html_lines import FURNITURE, PROSE, UNMARKED, extract_lines
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.ordering import FirstAfter, LastBefore, with_window_columns

# Captures the host (without `www.`) and the path, skipping the scheme, user info and port.
_URL_PATTERN = (
    r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?"
    r"(?:www\.)?([^/?#]+?)(?::\d*)?(/[^?#]*|(?=[?#]|$))"
)
_RESULT_TYPE = pa.struct([("text", pa.string()), ("shared_lines", pa.int32())])


def extract_main_text(pages: DataFrame, use_markup: bool = True) -> DataFrame:
    """Replace `html` with the page's main `text` and add a `shared_lines` count.

    The text has one line per block, and is empty if the HTML is null or has no main text. Each page
    is diffed against one of the two adjacent paths in sort order, preferring the longer common
    prefix and then the earlier path. If either page fully contains the other, the neighbour is
    skipped as a duplicate. Pages with the same path, such as duplicate rows, are never diffed
    against each other, and the one with the most lines represents that path.

    A page with no neighbour (it is the only page on its host, or its `url` is null or has no host)
    is filtered by markup alone. If `use_markup` is false, only the diff is used. Other columns are
    passed through, unless they have the same name as an added column.
    """
    other_cols = [quoted_col(name) for name in pages.columns if name != "html"]
    lines = map_text_batches("html", "binary", lambda: _compress_page_lines)
    parsed = pages.select(
        struct(*other_cols).alias("row"), *_parse_host_and_path(), lines.alias("lines")
    )
    paired = skew_safe_join(
        parsed, _find_adjacent_pages(pages), "host", "path", how="left"
    )

    def diff_pages(
        lines: pa.Array, path: pa.Array, before: pa.Array, after: pa.Array
    ) -> pa.Array:
        rows = (
            [value.as_py() for value in row] for row in zip(lines, path, before, after)
        )
        return pa.array(
            [_remove_boilerplate(*row, use_markup) for row in rows], _RESULT_TYPE
        )

    diff_udf = arrow_udf(diff_pages, "text string, shared_lines int")
    new_cols = diff_udf("lines", "path", "before", "after")
    return flatten_structs(paired.select("row", new_cols.alias("added")))


def _parse_host_and_path() -> list[Column]:
    url = col("url").cast("string")
    host = nullif(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(""))
    path = rtrim(regexp_extract(url, _URL_PATTERN, 2), lit("/"))
    return [host.alias("host"), path.alias("path")]


def _find_adjacent_pages(pages: DataFrame) -> DataFrame:
    """Return the path and line hashes `before` and `after` each `host` and `path` that has text."""
    with_host = pages.select(*_parse_host_and_path(), "html").filter(
        col("host").isNotNull()
    )
    hashed = with_host.withColumn(
        "hashes", map_text_batches("html", "array<long>", lambda: _hash_page_lines)
    )
    paths = (
        hashed.filter(size("hashes") > 0)
        .groupBy("host", "path")
        .agg(F.max(struct(size("hashes"), "hashes"))["hashes"].alias("hashes"))
    )
    page = struct("path", "hashes")
    neighbours = with_window_columns(
        paths, ["host"], ["path"], before=LastBefore(page), after=FirstAfter(page)
    )
    return neighbours.drop("hashes")


def _hash_lines(lines: Sequence[str]) -> list[int]:
    return [xxhash.xxh3_64_intdigest(line.encode()) >> 1 for line in lines]


def _hash_page_lines(pages: pa.Array) -> pa.Array:
    hashes = [_hash_lines(lines) for lines, _ in extract_lines(pages.to_pylist())]
    return pa.array(hashes, pa.list_(pa.int64()))


def _compress_page_lines(pages: pa.Array) -> pa.Array:
    """Serialise each page as its markup labels followed by its lines, and compress it."""
    compress = zstandard.ZstdCompressor().compress
    parsed = extract_lines(pages.to_pylist())
    return pa.array(
        [compress("\n".join([labels, *lines]).encode()) for lines, labels in parsed]
    )


def _remove_boilerplate(
    compressed: bytes,
    path: str | None,
    before: dict | None,
    after: dict | None,
    use_markup: bool,
) -> tuple[str, int]:
    labels, *lines = zstandard.decompress(compressed).decode().split("\n")
    if not use_markup:
        labels = UNMARKED * len(lines)
    content_indices = [i for i, label in enumerate(labels) if label != FURNITURE]

    hashes = _hash_lines(lines)
    neighbours = sorted(
        filter(None, (before, after)),
        key=lambda page: -len(commonprefix([path, page["path"]])),
    )
    for page in neighbours:
        shared = set(longest_common_subsequence(hashes, page["hashes"]))
        if len(shared) < len(page["hashes"]) and not shared.issuperset(content_indices):
            break
    else:
        shared = set()

    main_lines = [
        lines[i] for i in content_indices if i not in shared or labels[i] == PROSE
    ]
    return "\n".join(main_lines), len(shared)
