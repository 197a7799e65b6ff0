from __future__ import annotations

import base64
import random

import pytest
import zstandard
from millrace.llm.quality import CompressionBand, QualityRules, assess_quality
from tests.llm.support import make_documents_df, make_prose
from tests.support import create_df, rows_of

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def get_rejection_reasons(spark, texts, rules=QualityRules()) -> list[str | None]:
    assessed_df = assess_quality(
        make_documents_df(spark, list(enumerate(texts))), rules
    )
    return [reason for _, reason in rows_of(assessed_df, "document.doc_id", "reason")]


def make_base64_noise(n_lines: int) -> str:
    # Synthetic data: base64-encoded random bytes.
    return base64.encodebytes(random.Random(1).randbytes(57 * n_lines)).decode()


def make_templated_text(n_lines: int) -> str:
    """Generate repetitive text with no repeated word trigrams."""
    return "\n".join(
        f"congratulations-valued-customer-number {i}" for i in range(n_lines)
    )


def make_symbol_spam(n_words: int, seed: int) -> str:
    # Synthetic data: prose corrupted by a run of symbols after every word.
    rng = random.Random(seed)
    return " ".join(
        word + 3 * rng.choice("#*$%&") for word in make_prose(n_words, seed).split()
    )


def truncate_to_bytes(text: str, n_bytes: int) -> str:
    return text.encode()[:n_bytes].decode(errors="ignore")


def make_typical_texts(n_bytes: int) -> list[str]:
    return [truncate_to_bytes(make_prose(n_bytes, seed), n_bytes) for seed in range(30)]


def test_compression_bands_reject_texts_that_pass_base_rules(spark):
    texts = [
        make_prose(400, 1),
        make_templated_text(200),
        make_base64_noise(100),
        make_templated_text(300) + "\n" + make_base64_noise(150),
    ]
    assert get_rejection_reasons(spark, texts) == [
        None,
        "repetitive",
        "incompressible",
        "odd_chunks",
    ]


def test_bands_fitted_by_length_reject_spam_that_passes_fixed_bands(spark):
    spam = [
        truncate_to_bytes(make_symbol_spam(500, 1), n_bytes) for n_bytes in (700, 1900)
    ]
    assert get_rejection_reasons(spark, spam) == [None, None]
    assert (
        get_rejection_reasons(
            spark, [*spam, *make_typical_texts(700), *make_typical_texts(1900)]
        )
        == ["repetitive"] * 2 + [None] * 60
    )


def test_length_outliers_are_assessed_against_corpus_chunk_statistics(spark):
    texts = [
        make_symbol_spam(50_000, 1),
        make_prose(50_000, 1),
        *make_typical_texts(3000),
    ]
    assert get_rejection_reasons(spark, texts) == ["odd_chunks"] + [None] * 31


def test_bands_are_fitted_per_language(spark):
    spam = [truncate_to_bytes(make_symbol_spam(500, seed), 1900) for seed in range(30)]
    texts = {
        None: [spam[0], *make_typical_texts(1900)],
        "symbolic": spam,
        "rare": spam[:1],
    }
    docs_df = create_df(
        spark,
        [(lang, text) for lang in texts for text in texts[lang]],
        "lang string, text string",
    )
    assert rows_of(
        assess_quality(docs_df).filter("NOT kept"), "document.lang", "document.text"
    ) == [(None, spam[0])]


def test_duplicates_do_not_bias_fitted_bands(spark):
    duplicates = [truncate_to_bytes(make_symbol_spam(500, 1), 1900)] * 100
    assert (
        get_rejection_reasons(spark, [*duplicates, *make_typical_texts(1900)])
        == ["repetitive"] * 100 + [None] * 30
    )


def test_trailing_outlier_chunks_cause_rejection_only_above_tolerance(spark):
    assert get_rejection_reasons(
        spark,
        [
            make_prose(20_000, 1) + make_base64_noise(80),
            make_prose(20_000, 1) + make_base64_noise(900),
        ],
    ) == [None, "odd_chunks"]


def test_compression_thresholds_depend_on_text_length(spark):
    rules = QualityRules(
        bands=(CompressionBand(0, 0, 1), CompressionBand(1000, 0.9, 1))
    )
    text = make_prose(300, 1).encode("ascii", "ignore").decode()
    assert get_rejection_reasons(spark, [text[:999], text[:1000]], rules) == [
        None,
        "repetitive",
    ]


def test_base_thresholds_are_inclusive(spark):
    words = [f"{word}{i}" for i, word in enumerate(make_prose(75, 1).split())]
    texts = [words[:49], words[:50], words + words[:25], words + words[:26]]
    assert get_rejection_reasons(spark, map(" ".join, texts)) == [
        "too_short",
        None,
        None,
        "repeated_words",
    ]


def test_compression_ratio_is_computed_over_full_text(spark):
    data = make_prose(5000, 1).encode()
    ((ratio, n_chunks),) = rows_of(
        assess_quality(make_documents_df(spark, [(1, data.decode())])),
        "ratio",
        "n_chunks",
    )
    assert ratio == pytest.approx(len(zstandard.compress(data)) / len(data), abs=0.001)
    assert n_chunks == -(-len(data) // 2048)
