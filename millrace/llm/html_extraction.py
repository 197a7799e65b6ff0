"""Main text extraction from web pages, using per-host template detection.

The token streams of a host's pages are concatenated, and a suffix array groups identical substrings. Substrings that
occur on many distinct pages form the host's template. Blocks covered by the template are removed, and unique text is
kept. Boilerplate identified by markup is removed first, since a single-page host has no repetition to detect.

Large hosts are partitioned into task-sized shards. A substring that is frequent in the host is at least as frequent,
proportionally, in one of its shards, so the per-shard suffix arrays miss no candidate. A second pass counts the
candidates across all shards (Savasere, Omiecinski and Navathe, 1995). The result is equivalent to using a single
suffix array over the whole host.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.llm.corpus import null_to_empty, apply_text_udf, estimate_num_partitions
from millrace.llm.html_blocks import content_blocks
from millrace.llm.windows import TokenStream, coverage_mask, run_start_mask
from millrace.operators.joins import lookup
from millrace.storage.scratch import materialize, materialize_with_metrics

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_CONTENT_SCHEMA = "marked boolean, tags array<string>, texts array<string>"
_SUBSTRING_SCHEMA = "host string, n_shards int, substring long, n_pages long"
# Size shards so that a common substring occurs on at least this many pages. Otherwise all their text would qualify.
_PAGES_PER_COMMON_SUBSTRING = 6


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying substrings of at least `min_tokens` tokens (words and block tags) as template.

    A substring is site-wide if it occurs on `site_share` of a host's pages, and common if it occurs on `common_share`
    of them. Both require at least two pages. A block is removed if such substrings cover more than half its words.

    Articles that quote or copy each other must keep their text. Pages with article markup therefore lose only
    site-wide text, and only if it occurs on at least `min_sure_pages` pages. Other pages also lose common text, unless
    less than `min_unique_share` of their non-site-wide text would remain. A page can lose every block only if it has
    no article markup and its host has at least `min_sure_pages` pages.
    """

    min_tokens: int = 8
    site_share: float = 0.8
    common_share: float = 0.02
    min_sure_pages: int = 8
    min_unique_share: float = 0.25


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` tokens using prefix doubling, and return their start indices and ranks.

    Adjacent suffixes have the same rank if and only if they share a prefix of at least `depth` tokens.
    """
    suffixes = np.argsort(tokens)
    sorted_ranks = np.cumsum(run_start_mask(tokens[suffixes]))
    ranks = np.empty(len(tokens), np.int64)
    prefix_len = 1
    while prefix_len < depth:
        step = min(prefix_len, depth - prefix_len)
        ranks[suffixes] = sorted_ranks
        keys = ranks << 32
        keys[:-step] |= ranks[step:]
        suffixes = np.argsort(keys)
        sorted_ranks = np.cumsum(run_start_mask(keys[suffixes]))
        prefix_len = prefix_len + step
    return suffixes, sorted_ranks


class _Shard:
    """Pages from one host as a single token stream, with each block encoded as start tag, words and end tag."""

    def __init__(self, pages: pa.Table, rules: TemplateRules):
        self.pages, self.rules = pages, rules
        self.contents = pages["content"].to_pylist()
        page_keys, self.page_of_row = np.unique(
            pages["identity"].to_numpy(), return_inverse=True
        )
        self.n_pages = len(page_keys)
        self.n_host_pages = pages["n_host_pages"][0].as_py() or self.n_pages

    def _stream(self) -> tuple[TokenStream, np.ndarray, np.ndarray]:
        """Return the token stream, and the start offset and hash of each window of `min_tokens` tokens."""
        texts = (
            " ".join(map("<{0}> {1} </{0}>".format, page["tags"], page["texts"]))
            for page in self.contents
        )
        stream = TokenStream(text.encode().split() for text in texts)
        starts = stream.window_starts(self.rules.min_tokens)
        return (
            stream,
            starts,
            stream.window_hashes(starts, self.rules.min_tokens).view(np.int64),
        )

    def _pages_needed(self, fraction: float) -> int:
        return max(2, int(np.ceil(round(fraction * self.n_host_pages, 6))))

    def _report(self, substrings: np.ndarray, n_pages: np.ndarray) -> pa.Table:
        host_columns = {
            name: pa.repeat(self.pages[name][0], len(substrings))
            for name in ("host", "n_shards")
        }
        return pa.table({**host_columns, "substring": substrings, "n_pages": n_pages})

    def _distinct_pages(
        self, group_ids: np.ndarray, row_indices: np.ndarray, n_groups: int
    ) -> np.ndarray:
        pairs = np.sort(group_ids * self.n_pages + self.page_of_row[row_indices])
        return np.bincount(
            pairs[run_start_mask(pairs)] // self.n_pages, minlength=n_groups
        )

    def frequent_substrings(self) -> pa.Table:
        """Return candidate substrings whose frequency in this shard, scaled to the host, meets `common_share`."""
        stream, starts, hashes = self._stream()
        suffixes, sorted_ranks = suffix_array(stream.tokens, self.rules.min_tokens)
        ranks = np.empty(len(suffixes), np.int64)
        ranks[suffixes] = sorted_ranks
        n_pages = self._distinct_pages(
            ranks[starts], stream.text_of[starts], len(ranks) + 1
        )[ranks[starts]]
        is_frequent = (
            n_pages * self.n_host_pages
            >= self._pages_needed(self.rules.common_share) * self.n_pages
        )
        substrings, first_indices = np.unique(hashes[is_frequent], return_index=True)
        return self._report(substrings, n_pages[is_frequent][first_indices])

    def count_pages(self, candidates: pa.Table) -> pa.Table:
        """Count the distinct pages in this shard that contain each candidate substring."""
        substrings = np.sort(candidates["substring"].to_numpy())
        if not len(substrings):
            return self._report(substrings, substrings)
        stream, starts, hashes = self._stream()
        found, indices = _lookup_sorted(hashes, substrings)
        return self._report(
            substrings,
            self._distinct_pages(
                indices, stream.text_of[starts[found]], len(substrings)
            ),
        )

    def _template_blocks(
        self, page_counts: pa.Table, block_to_page: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the blocks to remove, given the host-level page count of each frequent substring."""
        rules = self.rules
        page_counts = page_counts.sort_by("substring")
        stream, starts, hashes = self._stream()
        found, indices = _lookup_sorted(hashes, page_counts["substring"].to_numpy())
        starts, n_pages = starts[found], page_counts["n_pages"].to_numpy()[indices]
        n_words = np.array(
            [text.count(" ") + 1 for page in self.contents for text in page["texts"]],
            np.int64,
        )
        end_tags = np.cumsum(n_words + 2) - 1

        def flag_repeated(min_pages: int) -> np.ndarray:
            prefix_sums = np.cumsum(
                coverage_mask(
                    starts[n_pages >= min_pages], rules.min_tokens, len(stream.tokens)
                )
            )
            return (
                2 * (prefix_sums[end_tags - 1] - prefix_sums[end_tags - 1 - n_words])
                > n_words
            )

        def count_remaining_words(is_removed: np.ndarray) -> np.ndarray:
            return np.bincount(block_to_page, n_words * ~is_removed, len(self.pages))[
                block_to_page
            ]

        min_site_pages = self._pages_needed(rules.site_share)
        is_site_wide = flag_repeated(min_site_pages)
        is_common = flag_repeated(self._pages_needed(rules.common_share))
        is_copy = count_remaining_words(
            is_common
        ) < rules.min_unique_share * count_remaining_words(is_site_wide)
        in_article = np.array([page["marked"] for page in self.contents])[block_to_page]
        is_article_template = flag_repeated(max(min_site_pages, rules.min_sure_pages))
        is_template = np.where(
            in_article, is_article_template, np.where(is_copy, is_site_wide, is_common)
        )
        allow_empty = ~in_article & (self.n_host_pages >= rules.min_sure_pages)
        return is_template & (allow_empty | (count_remaining_words(is_template) > 0))

    def main_texts(self, page_counts: pa.Table) -> pa.Table:
        n_blocks = [len(page["texts"]) for page in self.contents]
        keep_mask = np.ones(sum(n_blocks), bool)
        if len(page_counts):
            keep_mask = ~self._template_blocks(
                page_counts, np.repeat(np.arange(len(n_blocks)), n_blocks)
            )
        spans = pairwise(np.cumsum([0, *n_blocks]))
        texts = [
            "\n\n".join(compress(page["texts"], keep_mask[a:b]))
            for page, (a, b) in zip(self.contents, spans)
        ]
        return self.pages.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _lookup_sorted(
    values: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `values` found in `sorted_keys`, and the indices of the matching keys."""
    indices = np.searchsorted(sorted_keys, values).clip(max=len(sorted_keys) - 1)
    found = sorted_keys[indices] == values
    return found, indices[found]


def _shard_pages(pages: DataFrame, shard_bytes: int, fewest_pages: float) -> DataFrame:
    """Parse each page into `content` and partition by `host` and `shard`. Only multi-shard hosts get `n_host_pages`."""
    host = F.nullif(
        F.regexp_extract(F.lower(null_to_empty("url")), _HOST_PATTERN, 1), F.lit("")
    )
    fallback_host = F.concat(
        F.lit("/"), F.xxhash64("page_id", "url", "html").cast("string")
    )
    with_host = pages.select("page_id", "url", "html").withColumns(
        {
            "host": F.coalesce(host, fallback_host),
            "identity": F.xxhash64("page_id", "url"),
        }
    )
    n_pages = F.count_distinct("identity")
    n_bytes = F.zeroifnull(F.sum(F.octet_length("html")))
    n_shards = F.least(F.ceil(n_bytes / shard_bytes), F.floor(n_pages / fewest_pages))
    host_stats = with_host.groupBy("host").agg(
        n_pages.alias("n_host_pages"),
        n_shards.cast("int").alias("n_shards"),
        n_bytes.alias("n_bytes"),
    )
    host_stats, metrics = materialize_with_metrics(
        host_stats, "hosts", n_bytes=F.zeroifnull(F.sum("n_bytes"))
    )
    large_hosts = materialize(
        host_stats.filter("n_shards > 1").drop("n_bytes"), "large_hosts"
    )
    parsed = with_host.withColumn(
        "content",
        apply_text_udf(content_blocks, StructType.fromDDL(_CONTENT_SCHEMA), "html"),
    ).drop("html")
    return (
        lookup(parsed, large_hosts, ["host"], spread_by=["page_id"])
        .fillna({"n_shards": 1})
        .withColumn("shard", F.pmod("identity", "n_shards").cast("int"))
        .repartition(
            estimate_num_partitions(
                pages.sparkSession, metrics["n_bytes"], shard_bytes
            ),
            "host",
            "shard",
        )
    )


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules(), shard_bytes: int = 2**19
) -> DataFrame:
    """Extract the main text from each row's full `html`, returning `page_id`, `url` and `text`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in page order with
    blank lines. `shard_bytes` is the approximate amount of HTML a task processes at once and does not affect the
    result. Only the block text is shuffled, once, and all three passes reuse that shuffle.

    Pages with null HTML or no content yield an empty string. Pages whose URL is null or has no host are processed in
    isolation. Duplicate rows are preserved in the output but count as one page. Other columns are ignored.
    """
    sharded = _shard_pages(
        pages,
        shard_bytes,
        fewest_pages=_PAGES_PER_COMMON_SUBSTRING / rules.common_share,
    )
    shards = sharded.groupBy("host", "shard")

    def apply_per_shard(
        substrings: DataFrame, func: Callable[..., pa.Table], schema: StructType
    ) -> DataFrame:
        def apply(shard: pa.Table, shard_substrings: pa.Table) -> pa.Table:
            return (
                func(_Shard(shard, rules), shard_substrings)
                if len(shard)
                else pa.table({})
            )

        replicated = substrings.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
        )
        return shards.cogroup(replicated.groupBy("host", "shard")).applyInArrow(
            apply, schema
        )

    def sum_counts(substrings: DataFrame) -> DataFrame:
        return substrings.groupBy("host", "n_shards", "substring").agg(
            F.sum("n_pages").alias("n_pages")
        )

    candidates = sum_counts(
        shards.applyInArrow(
            lambda shard: _Shard(shard, rules).frequent_substrings(), _SUBSTRING_SCHEMA
        )
    )
    counts = sum_counts(
        apply_per_shard(
            candidates, _Shard.count_pages, StructType.fromDDL(_SUBSTRING_SCHEMA)
        )
    )
    return apply_per_shard(
        counts,
        _Shard.main_texts,
        sharded.select("page_id", "url").schema.add("text", "string"),
    )
