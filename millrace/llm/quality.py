"""Quality filters that reject short, repetitive and incompressible texts.

The compression ratio of prose decreases with length and otherwise stays in a narrow band. Templated and repetitive
texts fall below that band, and encoded data and noise fall above it. Fixed-size chunks are also checked, because a text
that is half repetition and half noise has the same overall ratio as prose.

The band depends on the language and the corpus, so it is fitted to the input using the median ratio and the median
absolute deviation (MAD). This needs no labels, but assumes that most texts of a given language and length are prose.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from millrace.functions.once import pushdown_barrier
from millrace.llm.corpus import null_to_empty, to_utf8
from millrace.llm.windows import coverage_mask
from millrace.storage.scratch import materialize

_SYMBOLS = b"#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3
_COMPRESSION_LEVEL = 3
# Sentinel `step` value: chunks are fitted as a separate length bucket.
_CHUNK_STEP = -1
# A text's weight is split across its chunks so that long texts do not dominate the fit. Weights must be integers.
_TEXT_WEIGHT = 2**20
# Converts the MAD to a standard deviation, assuming a normal distribution.
_MAD_SCALE = 1.4826
_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_TYPE = pa.struct(
    [
        *((name, pa.int64()) for name in (*_COUNT_FIELDS, "n_bytes", "n_compressed")),
        ("chunks", pa.list_(pa.int32())),
    ]
)


class CompressionBand(NamedTuple):
    """The allowed range of compression ratios (compressed / original size) for texts of at least `from_bytes`."""

    from_bytes: int
    low: float
    high: float


# Outer bounds, wide enough for prose in scripts with one to three bytes per character. Base64 always stays above 0.75.
PROSE_BANDS = (
    CompressionBand(0, 0.30, 1.20),
    CompressionBand(256, 0.28, 0.92),
    CompressionBand(512, 0.25, 0.86),
    CompressionBand(1024, 0.20, 0.81),
    CompressionBand(2048, 0.18, 0.74),
    CompressionBand(8192, 0.14, 0.66),
    CompressionBand(65536, 0.10, 0.58),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two fields define the base rules, and the rest configure the compression checks.

    Fitted bands narrow the fixed `bands`. They extend `deviations_below` and `deviations_above` standard deviations
    from the median, and at least `min_margin` times the median. The upper margin is wider because names, numbers and
    addresses make good prose harder to compress.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    chunk_bytes: int = 2048
    max_odd_chunk_share: float = 0.3
    language_column: str = "lang"
    steps_per_doubling: int = 4
    min_fitted_texts: int = 20
    deviations_below: float = 3.5
    deviations_above: float = 10.0
    min_margin: float = 0.05

    def side(self, n_compressed: Column, n_bytes: Column) -> Column:
        """Return `repetitive` below the fixed band for this length, `incompressible` above it, and null within it."""
        label = F.lit(None).cast("string")
        for band in sorted(self.bands):
            band_label = _classify_compression(
                n_compressed, n_bytes, F.lit(band.low), F.lit(band.high)
            )
            label = F.when(n_bytes >= band.from_bytes, band_label).otherwise(label)
        return label


def _classify_compression(
    n_compressed: Column, n_bytes: Column, low: Column, high: Column
) -> Column:
    return F.when(n_compressed < low * n_bytes, "repetitive").when(
        n_compressed > high * n_bytes, "incompressible"
    )


def _count_repeated_words(words: list[bytes]) -> int:
    first_seen: dict[tuple[bytes, ...], int] = {}
    ngrams = zip(*(words[offset:] for offset in range(_REPEAT_NGRAM_SIZE)))
    ngram_ids = np.fromiter(
        map(first_seen.setdefault, ngrams, range(len(words))), np.int64
    )
    return int(
        coverage_mask(
            np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1),
            _REPEAT_NGRAM_SIZE,
            len(words),
        ).sum()
    )


def _compute_metrics(
    data: bytes, compressor: zstandard.ZstdCompressor, chunk_bytes: int
) -> dict:
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    # Align the last chunk to the end of the text, overlapping the previous one, so that all chunks have the same size.
    last_start = len(data) - chunk_bytes
    starts = [*range(0, last_start, chunk_bytes), last_start] if last_start >= 0 else []
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode(errors="replace")),
        "n_symbols": len(data) - len(data.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_bytes": len(data),
        "n_compressed": len(compressor.compress(data)),
        "chunks": [
            len(compressor.compress(data[start : start + chunk_bytes]))
            for start in starts
        ],
    }


def _metrics_column(text: Column | str, chunk_bytes: int) -> Column:
    def compute_batch_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, write_content_size=False
        )
        for texts in batches:
            yield pa.array(
                [
                    _compute_metrics(value.as_py(), compressor, chunk_bytes)
                    for value in texts
                ],
                _METRICS_TYPE,
            )

    return F.arrow_udf(compute_batch_metrics, from_arrow_type(_METRICS_TYPE))(
        to_utf8(text)
    )


def _with_metrics(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each `document` with its metrics, `language`, length bucket (`step`) and failed base rule, if any."""
    language = (
        documents[rules.language_column]
        if rules.language_column in documents.columns
        else F.lit(None)
    )
    metrics_df = documents.select(
        F.struct("*").alias("document"),
        null_to_empty(language.cast("string")).alias("language"),
        pushdown_barrier(_metrics_column("text", rules.chunk_bytes)).alias("m"),
    )
    is_too_short = F.col("n_words") < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        metrics_df.select("document", "language", "m.*")
        .withColumn("step", F.floor(rules.steps_per_doubling * F.log2("n_bytes")))
        .withColumn(
            "base_reason",
            F.when(is_too_short, "too_short").when(is_repetitive, "repeated_words"),
        )
    )


def _ratio_histogram(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Build a weighted histogram of compression ratios for each language and length bucket.

    Ratios are rounded to three decimals, which bounds the rows per bucket regardless of the number of texts.
    """

    def make_entry(step: Column, ratio: Column, weight: Column) -> Column:
        return F.struct(
            step.alias("step"), F.round(ratio, 3).alias("ratio"), weight.alias("weight")
        )

    text_entry = make_entry(
        F.col("step"), F.try_divide("n_compressed", "n_bytes"), F.lit(_TEXT_WEIGHT)
    )
    chunk_weight = F.ceil(F.try_divide(F.lit(_TEXT_WEIGHT), F.size("chunks")))
    chunk_entries = F.transform(
        "chunks",
        lambda size: make_entry(
            F.lit(_CHUNK_STEP), size / rules.chunk_bytes, chunk_weight
        ),
    )
    return (
        _with_metrics(documents, rules)
        .where(
            F.isnull("base_reason")
            & rules.side(F.col("n_compressed"), F.col("n_bytes")).isNull()
        )
        .select(
            "language",
            "step",
            "n_bytes",
            "n_compressed",
            "chunks",
            F.xxhash64("document.text").alias("digest"),
        )
        .distinct()
        .select("language", F.inline(F.concat(F.array(text_entry), chunk_entries)))
        .groupBy("language", "step", "ratio")
        .agg(F.sum("weight").alias("weight"))
    )


def _fit_bands(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit the `low` and `high` ratio bounds for each `language` and `step` that has enough distinct texts."""
    median = F.percentile("ratio", 0.5, F.col("weight")).over(
        Window.partitionBy("language", "step")
    )
    scaled_mad = _MAD_SCALE * F.percentile(
        F.abs(F.col("ratio") - F.col("median")), 0.5, F.col("weight")
    )
    step_bytes = F.pow(2.0, F.col("step") / rules.steps_per_doubling)
    n_bytes = F.when(F.col("step") == _CHUNK_STEP, rules.chunk_bytes).otherwise(
        step_bytes
    )
    # Near duplicates can drive the MAD to zero, but ratios still vary randomly, especially for short texts.
    margin_floor = F.greatest(rules.min_margin * F.col("median"), 1 / F.sqrt(n_bytes))
    low_margin, high_margin = (
        F.greatest(n_deviations * F.col("deviation"), margin_floor)
        for n_deviations in (rules.deviations_below, rules.deviations_above)
    )
    return (
        _ratio_histogram(documents, rules)
        .withColumn("median", median)
        .groupBy("language", "step", "median")
        .agg(scaled_mad.alias("deviation"), F.sum("weight").alias("weight"))
        .where(F.col("weight") >= rules.min_fitted_texts * _TEXT_WEIGHT)
        .select(
            "language",
            "step",
            (F.col("median") - low_margin).alias("low"),
            (F.col("median") + high_margin).alias("high"),
        )
    )


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row as a `document` struct, with quality metrics for its full `text` and the filter result.

    | Column | Meaning |
    | `n_words`, `word_chars` | Number of words, and their total length in code points |
    | `n_symbols` | Number of `#*$%&|<>` characters |
    | `n_dup_lines` | Number of non-blank lines that duplicate an earlier line |
    | `n_repeat_words` | Number of words covered by a trigram that occurs more than once in the text |
    | `base_failed` | Whether the text has too few words or too many repeated words |
    | `kept`, `reason` | Whether the text passes, and the first rule that it fails, or null |
    | `ratio` | Compressed size divided by original size, or null for an empty text |
    | `n_chunks`, `n_odd_chunks` | Number of chunks, and of those outside their band. 0 if shorter than a chunk |

    A null text is treated as empty, so its counts are 0 and it fails the base rules. Values equal to a threshold pass.

    Bands are fitted per language and length bucket on the distinct texts that pass the base rules and the fixed bands.
    Texts without a language form their own group. If there are too few texts to fit a band, only the fixed band
    applies. The input is read twice and no text is shuffled. Duplicate rows get the same result.
    """
    fitted_bands = materialize(_fit_bands(documents, rules), "bands")
    chunk_bands = fitted_bands.where(F.col("step") == _CHUNK_STEP)
    chunk_bands = chunk_bands.selectExpr(
        "language", "low AS chunk_low", "high AS chunk_high"
    )

    def classify(
        n_compressed: Column, n_bytes: Column, low_col: str, high_col: str
    ) -> Column:
        return F.coalesce(
            rules.side(n_compressed, n_bytes),
            _classify_compression(
                n_compressed, n_bytes, F.col(low_col), F.col(high_col)
            ),
        )

    chunk_bytes = F.lit(rules.chunk_bytes)
    outlier_chunks = F.filter(
        "chunks",
        lambda size: classify(size, chunk_bytes, "chunk_low", "chunk_high").isNotNull(),
    )
    reason = F.coalesce(
        "base_reason",
        classify(F.col("n_compressed"), F.col("n_bytes"), "low", "high"),
        F.when(
            F.col("n_odd_chunks") > rules.max_odd_chunk_share * F.col("n_chunks"),
            "odd_chunks",
        ),
    )
    return (
        _with_metrics(documents, rules)
        .join(F.broadcast(fitted_bands), ["language", "step"], "left")
        .join(F.broadcast(chunk_bands), "language", "left")
        .withColumns(
            {"n_chunks": F.size("chunks"), "n_odd_chunks": F.size(outlier_chunks)}
        )
        .withColumns({"base_failed": F.isnotnull("base_reason"), "reason": reason})
        .withColumns(
            {
                "kept": F.isnull("reason"),
                "ratio": F.try_divide("n_compressed", "n_bytes"),
            }
        )
        .select(
            "document",
            *_COUNT_FIELDS,
            "base_failed",
            "kept",
            "reason",
            "ratio",
            "n_chunks",
            "n_odd_chunks",
        )
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass `assess_quality`, unchanged."""
    return assess_quality(documents, rules).where("kept").select("document.*")
