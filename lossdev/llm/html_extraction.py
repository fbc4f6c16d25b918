"""Extract the main text of web pages by diffing each page against the nearest page on the same host.

Pages with nearby URLs usually share a template, so lines that appear in both in the same order are treated as
boilerplate. Diffing cannot detect boilerplate that varies between pages, such as adverts and comments, and it would
misclassify a paragraph quoted by two articles as boilerplate. A page's own markup therefore takes precedence where
it classifies a line, and the diff classifies the remaining lines.
"""

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.llm.documents import arrow_schema, pack_row, apply_text_udf, unpack_row
from lossdev.llm.frames import Stage, skew_aware_join, number_rows, staged, workspace
from lossdev.llm.html_lines import extract_text_lines

URL_PATTERN = r"(?s)^\s*(?:(?:[a-zA-Z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
OUTLINE_SCHEMA = (
    "hashes array<long>, open array<int>, certain array<int>, digest binary"
)
CANDIDATES_SCHEMA = "lines array<struct<at: int, text: string>>"
DIFF_SCHEMA = "neighbour_url string, n_shared int, deleted array<int>, nearness int"
SEARCH_GROWTH_FACTOR = 8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from the ``html`` of each page, with blocks joined by an empty line.

    Each page is compared with the previous or next page on its host in URL path order, whichever shares the longer
    path prefix; ties go to the previous page. If a neighbour would remove all content, the other one is tried, followed
    by more distant pages if the markup leaves lines unclassified. Pages on a host that differ only in marked
    boilerplate are duplicates, and all reuse the result of the one sharing the longest path prefix with its neighbour.

    A page with no usable neighbour on its host, or with a null or hostless ``url``, is classified by its markup alone.
    Null or malformed HTML yields whatever text it has, duplicate rows get identical results, ids are ignored, and
    empty input produces empty output.

    Returns:
        The pages with ``text``, the ``neighbour_url`` that was used, and ``n_shared_lines``, the number of lines
        aligned with that neighbour.
    """
    key = F.struct(
        F.xxhash64("row.url").alias("url"), F.xxhash64("row.html").alias("html")
    )
    keyed_df = pack_row(pages).withColumn("page", key)
    with workspace(pages.sparkSession) as stage:
        outline = apply_text_udf(_build_outlines, OUTLINE_SCHEMA, "row.html")
        outlines_df = keyed_df.select(
            "page",
            F.struct(*_parse_url(F.col("row.url")), outline.alias("outline")).alias(
                "own"
            ),
        )
        outlines_df = stage(outlines_df.filter("own.host != ''")).dropDuplicates(
            ["page"]
        )
        diffs_df = staged(
            _compute_page_diffs(
                number_rows(outlines_df, ["own.host", "own.path", "page"], stage), stage
            )
        )
    parsed_df = keyed_df.withColumn(
        "lines",
        apply_text_udf(_extract_candidate_lines, CANDIDATES_SCHEMA, "row.html")[
            "lines"
        ],
    )
    text = F.arrow_udf(_join_lines, "string")("lines", "deleted")
    return unpack_row(
        parsed_df.join(diffs_df, "page", "left"),
        text=text,
        neighbour_url=F.col("neighbour_url"),
        n_shared_lines=F.zeroifnull("n_shared"),
    )


def _parse_url(url: Column) -> list[Column]:
    host = F.regexp_replace(
        F.lower(F.regexp_extract(url, URL_PATTERN, 1)), r"^www\.|:\d*$", ""
    )
    return [
        host.alias("host"),
        F.regexp_extract(url, URL_PATTERN, 2).alias("path"),
        url.alias("url"),
    ]


def _build_outlines(pages: list[bytes]) -> dict[str, Sequence]:
    """Hash every line, and list the indices of lines that the markup leaves unclassified or marks as main text.

    The ``digest`` covers only those lines, so duplicates share a digest regardless of their marked boilerplate.
    """
    parsed = [extract_text_lines(page.decode(errors="replace")) for page in pages]
    contents = (
        "\n".join(f"{line.certain:d}{line.text}" for line in lines if not line.excluded)
        for lines in parsed
    )
    return {
        "hashes": [
            [xxhash.xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]
            for lines in parsed
        ],
        "open": [
            [i for i, line in enumerate(lines) if not (line.excluded or line.certain)]
            for lines in parsed
        ],
        "certain": [
            [i for i, line in enumerate(lines) if line.certain] for lines in parsed
        ],
        "digest": [xxhash.xxh3_128_digest(content.encode()) for content in contents],
    }


def _extract_candidate_lines(pages: list[bytes]) -> dict[str, Sequence]:
    """Return the lines not marked as boilerplate, indexed after filtering so that duplicate pages share indices."""
    parsed = (extract_text_lines(page.decode(errors="replace")) for page in pages)
    return {
        "lines": [
            list(enumerate(line.text for line in lines if not line.excluded))
            for lines in parsed
        ]
    }


def _join_lines(candidates: pa.Array, deleted: pa.Array) -> pa.Array:
    pages = zip(
        candidates.to_pylist(), (set(indices or ()) for indices in deleted.to_pylist())
    )
    texts = [
        "\n\n".join(line["text"] for line in lines if line["at"] not in deleted_indices)
        for lines, deleted_indices in pages
    ]
    return pa.array(texts, pa.string())


def _compute_page_diffs(ordered_df: DataFrame, stage: Stage) -> DataFrame:
    """Select one diff for each group of duplicates (``kind``) and propagate it to all pages in the group."""
    pages = ordered_df.withColumns(
        {"kind": F.struct("own.host", "own.outline.digest"), "distance": F.lit(1)}
    )
    diffs_df = stage(_compare_with_neighbours(pages, ordered_df))
    groups_df = stage(
        diffs_df.groupBy("kind").agg(
            F.count("*").alias("count"), *_nearest_neighbour_aggs()
        )
    )
    unmatched_df = groups_df.filter("searching").select("kind", "number")
    results_df = groups_df.select("kind", "found")
    radius = 1
    while not unmatched_df.isEmpty():
        distances_df = ordered_df.sparkSession.range(
            radius + 1, radius * SEARCH_GROWTH_FACTOR + 1
        ).toDF("distance")
        probes_df = unmatched_df.join(ordered_df, "number").crossJoin(distances_df)
        expanded_df = stage(
            _compare_with_neighbours(probes_df, ordered_df)
            .groupBy("kind")
            .agg(*_nearest_neighbour_aggs())
        )
        results_df = results_df.union(expanded_df.select("kind", "found"))
        unmatched_df = expanded_df.filter("searching").select("kind", "number")
        radius = radius * SEARCH_GROWTH_FACTOR
    resolved_df = results_df.filter("found.nearness >= 0").join(
        groups_df.select("kind", "count"), "kind", "right"
    )
    return skew_aware_join(
        diffs_df.select("page", "kind"), resolved_df, "kind", "page"
    ).select("page", "found.*")


def _nearest_neighbour_aggs() -> list[Column]:
    """Build aggregates for a group's lowest ``number``, its nearest-neighbour diff, and its ``searching`` flag."""
    nearest_diff = F.min_by(
        "found", F.struct(-F.col("found.nearness"), "distance", "number")
    )
    is_searching = (F.max("found.nearness") < 0) & F.max_by(
        "can_go_on", F.struct("distance", "can_go_on")
    )
    return [
        F.min("number").alias("number"),
        nearest_diff.alias("found"),
        is_searching.alias("searching"),
    ]


def _compare_with_neighbours(pages: DataFrame, ordered_df: DataFrame) -> DataFrame:
    """Diff pages against those ``distance`` away in URL order. Joining on row number avoids skew from large hosts."""
    paired_df = pages
    for name, direction in (("before", -1), ("after", 1)):
        neighbours_df = ordered_df.select(
            F.col("number").alias("other"), F.col("own").alias(name)
        )
        neighbour_number = F.col("number") + direction * F.col("distance")
        paired_df = paired_df.withColumn("other", neighbour_number).join(
            neighbours_df, "other", "left"
        )
    diff_type = pa.struct(arrow_schema(DIFF_SCHEMA))

    @F.arrow_udf(DIFF_SCHEMA)
    def diff_pages(current: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        return pa.array(
            map(_diff_page, current.to_pylist(), before.to_pylist(), after.to_pylist()),
            diff_type,
        )

    has_previous, has_next = (
        F.col("own.host").eqNullSafe(F.col(f"{name}.host"))
        for name in ("before", "after")
    )
    can_continue = ((has_previous | has_next) & (F.size("own.outline.open") > 0)).alias(
        "can_go_on"
    )
    diff = diff_pages("own", "before", "after").alias("found")
    return paired_df.select("page", "kind", "number", "distance", diff, can_continue)


def _diff_page(
    page: dict, *neighbours: dict | None
) -> tuple[str | None, int, list[int], int]:
    """Diff a page against its nearest usable neighbour. ``nearness`` is the common path prefix length, or -1 if unmatched."""
    outline = page["outline"]
    candidate_indices = sorted(outline["open"] + outline["certain"])

    def common_prefix_length(other: dict) -> int:
        return len(os.path.commonprefix([page["path"], other["path"]]))

    same_host = [
        other for other in neighbours if other and other["host"] == page["host"]
    ]
    for other in sorted(same_host, key=common_prefix_length, reverse=True):
        shared = set(find_common_lines(outline["hashes"], other["outline"]["hashes"]))
        if not shared.issuperset(candidate_indices):
            deleted = shared.intersection(outline["open"])
            return (
                other["url"],
                len(shared),
                [i for i, pos in enumerate(candidate_indices) if pos in deleted],
                common_prefix_length(other),
            )
    return None, 0, [], -1


def find_common_lines(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the positions in ``left`` of a longest common subsequence of two sequences of line hashes."""
    common = set(left) & set(right)
    positions = [i for i, line in enumerate(left) if line in common]
    aligned = _hirschberg_align(
        np.array([left[i] for i in positions]),
        np.array([line for line in right if line in common]),
    )
    return [positions[i] for i in aligned]


def _hirschberg_align(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Align two sequences by divide and conquer in linear space (Hirschberg, 1975)."""
    if np.array_equal(left, right):
        return list(range(len(left)))
    if len(left) <= 1 or not len(right):
        return np.flatnonzero(np.isin(left, right)).tolist()
    middle = len(left) // 2
    split = np.argmax(
        _lcs_lengths(left[:middle], right)
        + _lcs_lengths(left[middle:][::-1], right[::-1])[::-1]
    )
    return _hirschberg_align(left[:middle], right[:split]) + [
        middle + i for i in _hirschberg_align(left[middle:], right[split:])
    ]


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` with each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for line in left:
        row[1:] = np.maximum.accumulate(np.where(right == line, row[:-1] + 1, row[1:]))
    return row
