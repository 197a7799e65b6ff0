"""Detect and redact credentials using only built-in Spark functions.

Some secrets can be identified by their format alone. Other values, such as user names, short passwords and server
addresses, are common and mean little in isolation, but together grant access to an account. These weak candidates are
reported only if a complementary part appears nearby in the same scope: a paragraph or a configuration file section.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntFlag
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.once import pushdown_barrier
from millrace.llm.corpus import null_to_empty, with_text
from millrace.operators.sizing import fits_broadcast
from millrace.storage.scratch import materialize


class CredentialPart(IntFlag):
    """The parts of a credential."""

    NONE = 0
    IDENTIFIER = 1
    SECRET = 2
    ENDPOINT = 4


@dataclass(frozen=True)
class Detector:
    """Detects one `kind` of span: capture group 1 of the leftmost non-overlapping matches of `pattern`.

    The group must be at the end of the match. Values shorter than `min_length` are dropped. Values shorter than
    `min_part_length` are reported but cannot confirm other candidates. A detector with `needs` set is weak: its matches
    must be confirmed by any one of those parts. Every match must contain one of the `cues`, substrings that serve as a
    prefilter because they are much cheaper to search for than the regex.
    """

    kind: str
    pattern: str
    part: CredentialPart
    needs: CredentialPart = CredentialPart.NONE
    min_length: int = 1
    min_part_length: int = 1
    cues: tuple[str, ...] = ("",)

    def lengths(self, text: Column) -> Column:
        """Return the length of the captured value in each match."""
        has_cue = reduce(operator.or_, (text.contains(cue) for cue in self.cues))
        return F.when(has_cue, _match_lengths(text, self.pattern, 1)).otherwise(
            F.array()
        )


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?"

STRONG_DETECTORS = (
    Detector(
        "assign",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        CredentialPart.SECRET,
        min_length=12,
        cues=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "access", r"(AKIA[A-Z0-9]{14,})", CredentialPart.IDENTIFIER, cues=("AKIA",)
    ),
    # Shorter matches are mostly card and order numbers.
    Detector("hex", r"([0-9a-f]{16,})", CredentialPart.SECRET, min_part_length=32),
)
WEAK_DETECTORS = (
    Detector(
        "account",
        rf"(?:(?i:user(?:_?name)?|login|(?:account|app|client|key)_?id){_ASSIGNMENT_PATTERN}|://(?=[\w.-]++:[^\s/@]++@))"
        r"([\w.@-]{2,})",
        CredentialPart.IDENTIFIER,
        needs=CredentialPart.SECRET,
        cues=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "password",
        rf"""(?i:password|passwd|pwd|secret|token|(?:api|access|secret)_?key){_ASSIGNMENT_PATTERN}([^\s"',;&<\[]{{4,}})""",
        CredentialPart.SECRET,
        needs=CredentialPart.IDENTIFIER | CredentialPart.ENDPOINT,
        cues=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "url_password",
        r"://[\w.-]*+:([^\s/@\[]++)(?=@)",
        CredentialPart.SECRET,
        needs=CredentialPart.IDENTIFIER | CredentialPart.ENDPOINT,
        cues=("://",),
    ),
    Detector(
        "key",
        r"(?<![\w+/.-])(?=[\w+/-]{32})(?=[^\sA-Z]{0,31}[A-Z])(?=[^\sa-z]{0,31}[a-z])(\w[\w+/-]++={0,2}+)(?![.:]\w)",
        CredentialPart.SECRET,
        needs=CredentialPart.IDENTIFIER,
    ),
    Detector(
        "endpoint",
        rf"(?:://(?:[^\s/@]*+@)?+|(?i:host|server|endpoint){_ASSIGNMENT_PATTERN}(?![\w+]++://))({_HOST_PATTERN})",
        CredentialPart.ENDPOINT,
        needs=CredentialPart.SECRET,
        cues=_ASSIGNMENT_OPERATORS,
    ),
)
DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

_SCOPE_END = Detector(
    "", r"(\n)(?=[\x20\t\r]*+\n|\[[\w .-]++\][\x20\t\r]*+\n)", CredentialPart.NONE
)
_CHUNK_CHARS = 1024
_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, match_start: bigint>>"
)


def _text_key() -> Column:
    """Build a join key that distinguishes texts even when ids are null or duplicated."""
    return F.struct(
        "doc_id", F.xxhash64(null_to_empty("text")).alias("text_hash")
    ).alias("key")


def _match_lengths(text: Column, pattern: str, group: int) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(pattern), group), lambda match: F.length(match)
    )


def _find_candidates(documents: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return the `start`, `end`, `match_start` and `scope` of every match, by text `key` and `detector` index.

    Spark's regex functions do not return the offsets of all matches. The segments from one match's end to the next
    one's are contiguous, so a running sum of their lengths gives the end offsets.
    """
    text = F.col("text")
    lengths_df = documents.select(
        _text_key(), null_to_empty("text").alias("text")
    ).withColumn(
        "lengths",
        pushdown_barrier(F.array(*(detector.lengths(text) for detector in detectors))),
    )

    def extract_matches(detector: Detector, lengths: Column) -> Column:
        end_deltas = _match_lengths(text, rf"\G(?s:.*?)(?:{detector.pattern})", 0)
        full_lengths = _match_lengths(text, detector.pattern, 0).alias("whole_length")
        return F.when(
            F.size(lengths) > 0,
            F.arrays_zip(
                end_deltas.alias("step"), lengths.alias("length"), full_lengths
            ),
        )

    detector_matches = [
        extract_matches(detector, F.col("lengths")[index])
        for index, detector in enumerate(detectors)
    ]
    scope_ends = extract_matches(_SCOPE_END, _SCOPE_END.lengths(text))
    is_scope_end = F.col("detector") == len(detectors)
    return (
        lengths_df.filter(F.size(F.flatten("lengths")) > 0)
        .select(
            "key",
            F.posexplode_outer(F.array(*detector_matches, scope_ends)).alias(
                "detector", "matches"
            ),
        )
        .select("key", "detector", F.posexplode("matches").alias("number", "match"))
        .repartition("key")
        .distinct()
        .withColumn(
            "end",
            F.sum("match.step").over(
                Window.partitionBy("key", "detector").orderBy("number")
            ),
        )
        .withColumn("start", F.col("end") - F.col("match.length"))
        .withColumn("match_start", F.col("end") - F.col("match.whole_length"))
        .withColumn(
            "scope",
            F.count_if(is_scope_end).over(Window.partitionBy("key").orderBy("start")),
        )
        .filter(~is_scope_end)
        .select("key", "scope", "detector", "start", "end", "match_start")
    )


def _detector_attribute(detectors: Sequence[Detector], name: str) -> Column:
    return F.lit([int(getattr(detector, name)) for detector in detectors])[
        F.col("detector")
    ]


def _confirm_candidates(
    candidates: DataFrame, detectors: Sequence[Detector], reach: int
) -> DataFrame:
    """Return the strong candidates, plus the weak ones that have a required part within `reach` characters.

    Confirmation between two weak candidates must be mutual. The range join uses bins of `reach` characters: each part
    is replicated to the bins around its start and end, and each candidate probes the bins of its own start and end. A
    candidate is therefore compared only with its neighbours, regardless of how many matches the text has.
    """
    length = F.col("end") - F.col("start")
    bin_size = max(reach, 1)
    flag_cols = {
        name: _detector_attribute(detectors, name) for name in ("part", "needs")
    }
    candidates = candidates.filter(
        length >= _detector_attribute(detectors, "min_length")
    ).withColumns(flag_cols)

    def explode_bins(*offsets: int) -> Column:
        bins = (
            F.floor(F.col(bound) / bin_size) + offset
            for bound in ("start", "end")
            for offset in offsets
        )
        return F.explode(F.array_distinct(F.array(*bins))).alias("cell")

    parts_df = candidates.filter(
        length >= _detector_attribute(detectors, "min_part_length")
    ).select("*", explode_bins(-1, 0, 1))
    weak_df = candidates.filter("needs != 0").select("*", explode_bins(0))
    join_condition = f"""weak.key = other.key AND weak.scope = other.scope AND weak.cell = other.cell
        AND weak.needs & other.part != 0 AND (other.needs = 0 OR other.needs & weak.part != 0)
        AND greatest(weak.start - other.end, other.start - weak.end) BETWEEN 0 AND {reach}"""
    confirmed_df = weak_df.alias("weak").join(
        parts_df.alias("other").hint("merge"), F.expr(join_condition), "left_semi"
    )
    return candidates.filter("needs = 0").unionByName(
        confirmed_df.select(candidates.columns)
    )


def find_secrets(
    documents: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 200
) -> DataFrame:
    """Return each row as a `document` struct, with the credential `spans` detected in its full `text`.

    A span has a `kind`, a `start` and an exclusive `end` in code points. It covers only the value, not the name that it
    is assigned to. The full match, including that name, begins at `match_start`. Spans are sorted by start and then by
    detector order. Spans of different kinds may overlap, but a weak span with the same range as a strong one is dropped.

    A null or empty text has no spans. Rows with null or duplicate ids each get the spans of their own text.
    """
    confirmed_df = _confirm_candidates(
        materialize(_find_candidates(documents, detectors), "candidates"),
        detectors,
        reach,
    )
    is_strong = F.col("needs") == 0
    has_strong_match = F.max(is_strong).over(Window.partitionBy("key", "start", "end"))
    kinds = F.lit([detector.kind for detector in detectors])
    spans = F.transform(
        F.sort_array(
            F.collect_set(F.struct("start", "detector", "end", "match_start"))
        ),
        lambda span: F.struct(
            kinds[span["detector"]], span["start"], span["end"], span["match_start"]
        ),
    )
    spans_df = (
        confirmed_df.repartition("key")
        .withColumn("is_news", is_strong | ~has_strong_match)
        .filter("is_news")
        .groupBy("key")
        .agg(spans.cast(_SPANS_TYPE).alias("spans"))
    )
    spans_df = materialize(spans_df, "spans")
    # Build the struct after the join so that column pruning can drop an unused text column before the shuffle.
    names_by_alias = {f"_{index}": name for index, name in enumerate(documents.columns)}
    document = F.struct(
        *(F.col(alias).alias(name) for alias, name in names_by_alias.items())
    )
    return (
        documents.select("*", _text_key())
        .toDF(*names_by_alias, "key")
        .join(
            spans_df.hint("broadcast" if fits_broadcast(spans_df) else "merge"),
            "key",
            "left",
        )
        .select(
            document.alias("document"),
            F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
        )
    )


def _gaps_around_spans(spans: Column, text_length: Column) -> Column:
    """Return the ranges that no span covers.

    With starts and ends sorted independently, there is a gap wherever end n precedes start n + 1.
    """
    starts = F.array_append(spans["start"], text_length.cast("long"))
    ends = F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long"))
    return F.filter(
        F.arrays_zip(ends.alias("start"), starts.alias("end")),
        lambda gap, index: (gap["end"] > gap["start"])
        | (index == 0)
        | (index == F.size(spans)),
    )


def _extract_gap_text(gap: Column) -> Column:
    """Extract a gap's text from only the `chunks` it overlaps, because `substring` always scans from the start."""
    first_chunk, last_chunk = (
        F.floor(gap[bound] / _CHUNK_CHARS).cast("int") for bound in ("start", "end")
    )
    chunk_text = F.array_join(
        F.slice("chunks", first_chunk + 1, last_chunk - first_chunk + 1), ""
    )
    return F.substring(
        chunk_text, gap["start"] % _CHUNK_CHARS + 1, gap["end"] - gap["start"]
    )


def redact_secrets(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = 200,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each contiguous range found by `find_secrets` with one `placeholder`. Other documents are unchanged."""
    text = F.col("document.text")
    has_secrets = F.size("spans") > 0
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    redacted = F.array_join(
        F.transform(
            _gaps_around_spans(F.col("spans"), F.length(text)), _extract_gap_text
        ),
        placeholder,
    )
    return (
        find_secrets(documents, detectors, reach)
        .withColumn("chunks", pushdown_barrier(F.when(has_secrets, chunks)))
        .withColumn(
            "text", pushdown_barrier(F.when(has_secrets, redacted).otherwise(text))
        )
        .select(
            with_text(
                F.col("document"), documents.schema, F.col("text"), has_secrets
            ).alias("document")
        )
        .select("document.*")
    )
