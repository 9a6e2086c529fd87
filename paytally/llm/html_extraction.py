"""Main text extraction from web pages, based on content repeated across the pages of a host.

The pages of a host are concatenated into a stream of markup and word tokens. A suffix array over
that stream finds long substrings that occur on multiple pages. Blocks covered by such substrings
are the site's template; the unique runs between them locate the article. A host too large for one
suffix array is salted into groups, and ``window_counts`` aggregates repeat counts across them.

Repeats alone cannot distinguish a user comment or a one-off advert from the article, and give no
signal for a single-page host, so ``html_article`` combines them with the page's own markup.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.arrays import (
    to_python_list,
    combine_hashes,
    hash_strings,
    lengths_to_offsets,
    lengths_to_segment_ids,
    split_words,
)
from paytally.llm.frames import left_join_columns, broadcast_if_small
from paytally.llm.html_article import (
    CONFIDENT_TEMPLATE_PAGES,
    ArticleExtractor,
    Outline,
    Support,
)
from paytally.llm.html_blocks import (
    FlatPage,
    Page,
    serialize_page,
    parse_page,
    unpack_page,
)
from paytally.llm.suffix_array import (
    count_distinct_owners,
    max_covering_count,
    assign_window_ids,
)
from paytally.llm.tasks import limit_arrow_batch_size, map_groups, sanitize_utf8
from paytally.llm.window_counts import (
    FINGERPRINT_SHUFFLE_SCHEMA,
    KEY_SHUFFLE_SCHEMA,
    HostGroup,
    Windows,
    aggregate_key_counts,
    aggregate_fingerprint_counts,
)
from paytally.operators.skew import repartition_by_keys
from paytally.sources.workspace import stage

MIN_REPEAT_TOKENS = 8
GROUP_BYTES = 1 << 21

_HOST_PATTERN = r"\A\s*(?:[^/:]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_FIRST_FOLDER_PATTERN = _HOST_PATTERN + r"[^/?#]*(?:/([^/?#]*)/)?"
_PAGE_OVERHEAD_BYTES = 256
# A block counts as repeated on N pages if at least this fraction of its tokens is.
_COVERAGE_RATIO = 0.7

# Maps window indices and per-page scope ids to the number of pages in scope containing each window.
_Counter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def extract_main_text(
    pages: DataFrame,
    min_repeat_tokens: int = MIN_REPEAT_TOKENS,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row of ``page_id, url, html``.

    Blocks are separated by blank lines. A host larger than ``group_bytes`` is salted into groups
    of about that size, each with its own suffix array. Repeats and pages are counted across the
    whole host, so the output does not depend on ``group_bytes``. Duplicate pages count as one
    page, so they keep their text, and duplicate rows are preserved in the output. Null or empty
    html yields an empty text, and long html is not truncated. Pages without a url are treated as
    one host. Other columns are ignored.

    Content shared by most pages of a section is also treated as template. A section is the pages
    of a host that share a top-level folder, or the same declared language and the same container
    elements around their text.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.lower(F.regexp_extract(url, _HOST_PATTERN, 1))
    rows = pages.select(
        "page_id",
        "url",
        sanitize_utf8("html").alias("html"),
        F.xxhash64(host).alias("host"),
    )
    folder = F.xxhash64("host", F.regexp_extract(url, _FIRST_FOLDER_PATTERN, 2))
    grouped = _assign_salted_groups(rows, group_bytes).withColumn("folder", folder)
    schema = grouped.select(
        "page_id", "url", F.col("html").alias("text")
    ).schema.toNullable()
    limit_arrow_batch_size(pages.sparkSession)
    parsed = grouped.withColumn("page", F.arrow_udf(_parse, "binary")("html")).drop(
        "html"
    )
    unsalted = parsed.where("parts IS NULL")
    salted = parsed.where("parts IS NOT NULL")
    tokenize = partial(_TokenStream, min_tokens=min_repeat_tokens)

    def emit_fingerprints(group: pa.RecordBatch) -> pa.RecordBatch:
        stream = tokenize(group)
        return stream.windows(group_bytes).send_prints(stream.window_numbers())

    def emit_keys(group: pa.Table, totals: pa.Table) -> pa.Table:
        return (
            tokenize(pa.concat_batches(group.to_batches()))
            .windows(group_bytes)
            .send_keys(totals)
        )

    def extract_salted_group(group: pa.Table, totals: pa.Table) -> pa.Table:
        stream = tokenize(pa.concat_batches(group.to_batches()))
        return pa.table(stream.texts(stream.windows(group_bytes).counter(totals)))

    def extract_host(group: pa.RecordBatch) -> pa.RecordBatch:
        stream = tokenize(group)
        return stream.texts(stream.own_counter())

    # All three passes over the salted groups of large hosts reuse the same shuffle of their pages.
    salted_groups = repartition_by_keys(salted, "group").groupBy("group")
    fingerprint_counts = aggregate_fingerprint_counts(
        map_groups(salted, "group", emit_fingerprints, FINGERPRINT_SHUFFLE_SCHEMA),
        CONFIDENT_TEMPLATE_PAGES,
    )
    key_counts = aggregate_key_counts(
        salted_groups.cogroup(fingerprint_counts.groupBy("group")).applyInArrow(
            emit_keys, KEY_SHUFFLE_SCHEMA
        )
    )
    cogrouped = salted_groups.cogroup(
        fingerprint_counts.union(key_counts).groupBy("group")
    )
    small_host_texts = map_groups(unsalted, "group", extract_host, schema)
    return cogrouped.applyInArrow(extract_salted_group, schema).unionByName(
        small_host_texts
    )


def _assign_salted_groups(rows: DataFrame, group_bytes: int) -> DataFrame:
    """Add a ``group`` key per host, salting large hosts into ``parts`` groups (null otherwise)."""
    size = F.coalesce(F.octet_length("html"), F.lit(0)) + _PAGE_OVERHEAD_BYTES
    rows = rows.withColumn("lot", F.xxhash64("page_id", "url", "html"))
    is_hot_key = (F.sum(size) - F.max(size) > group_bytes).alias("is_heap")
    hash_stats = stage(
        rows.groupBy("host", "lot").agg(F.sum(size).alias("bytes"), is_hot_key)
    )
    if not (hot_keys := hash_stats.where("is_heap").select("lot")).isEmpty():
        # Only generated ids can split identical rows. Stage them so they survive task retries.
        hot_keys = broadcast_if_small(hot_keys)
        row_id = F.xxhash64(F.monotonically_increasing_id())
        resalted = stage(rows.join(hot_keys, "lot", "semi").withColumn("lot", row_id))
        rows = rows.join(hot_keys, "lot", "anti").unionByName(resalted)

    num_groups = F.ceil(F.sum("bytes") / group_bytes).alias("parts")
    hosts = hash_stats.groupBy(F.col("host").alias("key")).agg(num_groups)
    large_hosts = broadcast_if_small(stage(hosts.where(F.col("parts") > 1)))
    group = F.xxhash64("host", F.pmod("lot", "parts")).alias("group")
    rows = left_join_columns(rows, F.col("host"), large_hosts, ["parts"])
    return rows.select("page_id", "url", "html", group, "host", "parts")


def _parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        html = batch.fill_null("").dictionary_encode()
        pages = map(parse_page, to_python_list(html.dictionary))
        serialized = (
            serialize_page(page, ArticleExtractor(page).outline()) for page in pages
        )
        yield pa.array(serialized, pa.binary()).take(html.indices)


class _TokenStream:
    """The distinct pages of a group, concatenated into a stream of markup and word tokens.

    Support is computed per scope and page. The scopes are host, folder and template; the last two
    only count windows flagged ``in_content``. One empty sentinel window per page is appended after
    the regular windows and is used to count pages.
    """

    def __init__(self, group: pa.RecordBatch, min_tokens: int) -> None:
        self.group = HostGroup(*(group[name][0].as_py() for name in HostGroup._fields))
        self._named = group.select(["page_id", "url"])
        encoded = group["page"].dictionary_encode()
        parsed = list(map(unpack_page, to_python_list(encoded.dictionary)))
        page_index: dict[tuple[int, int], int] = {}
        row_keys = zip(to_python_list(encoded.indices), to_python_list(group["folder"]))
        self.page_of_row = [
            page_index.setdefault(key, len(page_index)) for key in row_keys
        ]
        self._pages = pages = [parsed[code] for code, _ in page_index]
        self._outlines = outlines = [Outline(*page.notes) for page in pages]
        identities = np.array(
            [outline.identity_hash for outline in outlines], np.uint64
        )
        templates = np.array([outline.template_hash for outline in outlines], np.uint64)
        self.identities = identities.view(np.int64)
        hosts = [self.group.host] * len(pages)
        folders = [folder for _, folder in page_index]
        self.scopes = np.column_stack([hosts, folders, templates.view(np.int64)])
        self._length = min_tokens
        self._concatenate(pages)

    def window_hashes(self) -> np.ndarray:
        """Return the hash of each window, which is consistent across groups."""
        token_hashes = np.concatenate(
            [hash_strings(self._words), ~hash_strings(self._labels)]
        )
        hashes = token_hashes = np.pad(token_hashes, (0, len(self._pages)))[
            self._tokens
        ]
        for shift in range(1, self._length):
            hashes = combine_hashes(hashes, np.roll(token_hashes, -shift))
        return np.pad(hashes[self._starts], (0, len(self._pages)))

    def window_numbers(self) -> np.ndarray:
        """Return each window's 1-based suffix array interval id, or 0 for sentinel windows."""
        window_ids = assign_window_ids(self._tokens, self._length)[self._starts] + 1
        return np.pad(window_ids, (0, len(self._pages)))

    def own_counter(self) -> _Counter:
        """Return a counter backed by the local suffix array, for a group holding a whole host."""
        window_ids = self.window_numbers()
        owners = _dense_ranks(self.identities)[self.window_pages]

        def count_pages(indices: np.ndarray, scope: np.ndarray) -> np.ndarray:
            scoped_ids = (
                _dense_ranks(scope)[self.window_pages[indices]] << 32
                | window_ids[indices]
            )
            return count_distinct_owners(_dense_ranks(scoped_ids), owners[indices])

        return count_pages

    def windows(self, group_bytes: int) -> Windows:
        """Return this salted group's windows, for aggregation with the host's other groups."""
        window_arrays = self.window_hashes(), self.window_pages, self.in_content
        page_arrays = self.identities, self.scopes
        return Windows(
            self.group,
            group_bytes,
            CONFIDENT_TEMPLATE_PAGES,
            *window_arrays,
            *page_arrays,
        )

    def texts(self, counter: _Counter) -> pa.RecordBatch:
        """Return the group's rows with their article text, building page trees one at a time."""
        extractors = map(
            ArticleExtractor,
            (Page(page.blocks()) for page in self._pages),
            self._outlines,
        )
        pages = zip(extractors, *self._supports(counter))
        texts = [
            extractor.text(*host_support, sections)
            for extractor, host_support, *sections in pages
        ]
        return self._named.append_column("text", pa.array(texts).take(self.page_of_row))

    def _supports(self, counter: _Counter) -> Iterator[list[Support]]:
        (host, *sections), windows = self.scopes.T, np.arange(len(self.window_pages))
        yield self._of_blocks(windows, host_counts := counter(windows, host))
        repeated = np.flatnonzero((host_counts > 1) & self.in_content)
        for section in sections:
            yield self._of_blocks(repeated, counter(repeated, section))

    def _concatenate(self, pages: list[FlatPage]) -> None:
        words = split_words(
            pa.array([text for page in pages for text in page.texts], pa.string())
        )
        labels = [
            page.labels[position - 1] for page in pages for position in page.places
        ]
        labels = pa.array(labels, pa.string()).dictionary_encode()
        self._words, self._labels = words.distinct, labels.dictionary
        # Prefix each block with its tag, repeated as needed to pad short blocks to a full window.
        self._counts = np.diff(words.offsets)
        tag_counts = np.maximum(self._length - self._counts, 1)
        markup = np.repeat(labels.indices.to_numpy() + len(self._words), tag_counts)
        stream = np.insert(
            words.codes, np.repeat(words.offsets[:-1], tag_counts), markup
        )
        self._first_blocks = lengths_to_offsets([len(page.texts) for page in pages])
        page_offsets = lengths_to_offsets(self._counts + tag_counts)[self._first_blocks]
        separators = len(self._words) + len(self._labels) + np.arange(len(pages))
        self._tokens = np.insert(stream, page_offsets[1:], separators)

        token_pages = lengths_to_segment_ids(np.diff(page_offsets) + 1)
        last_starts = page_offsets[1:] + np.arange(len(pages)) - self._length
        self._starts = np.flatnonzero(
            np.arange(len(self._tokens)) <= last_starts[token_pages]
        )
        self.window_pages = np.append(token_pages[self._starts], np.arange(len(pages)))
        is_candidate = np.zeros(len(labels), bool)
        for outline, first_block in zip(self._outlines, self._first_blocks):
            is_candidate[first_block:][outline.candidates] = True
        token_mask = np.insert(
            is_candidate.repeat(self._counts + tag_counts), page_offsets[1:], False
        )
        self.in_content = np.append(token_mask[self._starts], np.ones(len(pages), bool))

    def _of_blocks(self, windows: np.ndarray, counts: np.ndarray) -> list[Support]:
        """Count the pages that contain most of each block. Unlisted windows default to one page."""
        window_counts, start_counts = (
            np.ones(len(arr), np.int64) for arr in (self.window_pages, self._tokens)
        )
        window_counts[windows] = counts
        start_counts[self._starts], page_totals = np.split(
            window_counts, [len(self._starts)]
        )
        word_support = max_covering_count(start_counts, self._length)[
            self._tokens < len(self._words)
        ]
        sorted_support = (
            np.sort(lengths_to_segment_ids(self._counts) << 32 | word_support)
            & 0xFFFFFFFF
        )
        max_uncovered = (self._counts * (1 - _COVERAGE_RATIO)).astype(int)
        block_support = sorted_support[
            lengths_to_offsets(self._counts)[:-1] + max_uncovered
        ].tolist()
        support_by_page = (
            block_support[start:end] for start, end in pairwise(self._first_blocks)
        )
        return list(zip(support_by_page, page_totals.tolist()))


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]
