"""Detect credentials in text using known patterns and the entropy of candidate strings.

The scan is a single projection of built-in functions, with no shuffles or Python UDFs.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.expressions import let, prefix_sums


@dataclass(frozen=True)
class PatternRule:
    """Flags matches of ``pattern`` whose capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of ``alphabet`` in which the entropy of any ``window`` reaches ``min_bits``.

    Entropy is measured in bits per character. A run that only uses characters from one of the
    ``narrower`` alphabets is skipped, since the class for that alphabet handles it.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    narrower: tuple[str, ...] = ()


PATTERN_RULES = (
    PatternRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    PatternRule("access", "AKIA[A-Z0-9]{16,}"),
    PatternRule("hex", "[0-9a-f]{24,}"),
)

BASE32 = string.ascii_uppercase + "234567"
BASE36 = string.ascii_lowercase + string.digits

# A random 24-character window has about 3.5 bits of entropy per character in hex and 4.2 in base64.
# A 16-character window has about 3.6 in base32 or base36. Lowercase base32 is detected as base36.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
    CharacterClass("entropy_base32", BASE32, 16, 3.0, (string.hexdigits,)),
    CharacterClass("entropy_base36", BASE36, 16, 3.0, (string.hexdigits,)),
    CharacterClass(
        "entropy_base36_upper", BASE36.upper(), 16, 3.0, (string.hexdigits, BASE32)
    ),
)

# Common high-entropy false positives: numbers, UUIDs, identifiers and paths made up of words,
# sequential characters, and documentation placeholders.
ALLOW_LIST = (
    r"^[0-9]+$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^(?:[A-Z]?[a-z]{2,}+|[/_-][a-z]?+(?![a-z])|[/_-])++$",
    r"^[A-Z/_-]+$",
    r"(?i)abcdefgh|01234567",
    r"(?i)example|placeholder|xxxxxx",
)

# Sums of n * log2(n) use fixed-point integers so the sliding window accumulates no rounding error.
UNITS_PER_BIT = 1 << 40


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each leftmost non-overlapping match."""

    def make_match(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        end_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(values, prefix_sums(end_deltas), make_match)
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def peak_entropy(value: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any full window of ``value``.

    For character counts n in a window of size w, the entropy is log2(w) - sum(n * log2(n)) / w.
    The sum is updated incrementally, as each step only changes the counts of the characters
    entering and leaving the window. ``value`` must contain only characters from the class's
    alphabet. Returns null if it is shorter than the window.
    """
    window = char_class.window
    terms = [round(n * math.log2(max(n, 1)) * UNITS_PER_BIT) for n in range(window + 1)]
    term_deltas = F.array(*(F.lit(curr - prev) for prev, curr in zip(terms, terms[1:])))

    def build_steps(codes: Column) -> Column:
        def make_step(code: Column, index: Column) -> Column:
            leaving = F.coalesce(F.get(codes, index - window), F.lit(-1))
            is_full = index >= window - 1
            return F.struct(
                code.alias("entering"), leaving.alias("leaving"), is_full.alias("full")
            )

        return F.transform(codes, make_step)

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        def update_count(count: Column, code: Column) -> Column:
            return (
                count
                + (code == step.entering).cast("int")
                - (code == step.leaving).cast("int")
            )

        added = term_deltas[acc.counts[step.entering]]
        removed = F.when(
            step.leaving >= 0, term_deltas[acc.counts[step.leaving] - 1]
        ).otherwise(0)
        total = acc.total + F.when(
            step.entering != step.leaving, added - removed
        ).otherwise(0)
        min_total = F.least(acc.least, F.when(step.full, total))
        return make_state(F.transform(acc.counts, update_count), total, min_total)

    codes = F.transform(
        F.split(value, ""), lambda c: F.instr(F.lit(char_class.alphabet), c) - 1
    )
    zeros = F.array_repeat(F.lit(0), len(char_class.alphabet))
    initial_state = make_state(zeros, F.lit(0).cast("long"), F.lit(None).cast("long"))
    min_total = F.aggregate(let(codes, build_steps), initial_state, slide_window).least
    return math.log2(window) - min_total / (window * UNITS_PER_BIT)


def _make_span(match: Column, rank: int, kind: str, bits: Column) -> Column:
    return F.struct(
        match.start.alias("start"),
        match.end.alias("end"),
        F.lit(rank).alias("rank"),
        F.lit(kind).alias("kind"),
        bits.cast("double").alias("bits"),
    )


def _pattern_spans(text: Column, rule: PatternRule, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        secret = F.regexp_extract(match.value, rule.pattern, rule.group)
        return F.length(secret if rule.group else match.value) >= rule.min_length

    matches = F.filter(_find_matches(text, rule.pattern), meets_min_length)
    return F.transform(
        matches, lambda match: _make_span(match, rank, rule.kind, F.lit(None))
    )


def _entropy_spans(
    text: Column, char_class: CharacterClass, rank: int, allow_list: Sequence[str]
) -> Column:
    exclusions = [
        *allow_list,
        *(f"^[{re.escape(alphabet)}]+$" for alphabet in char_class.narrower),
    ]

    def is_candidate(match: Column) -> Column:
        return ~F.array_contains(
            F.array(F.lit(False), *map(match.value.rlike, exclusions)), True
        )

    def score_match(match: Column) -> Column:
        return _make_span(
            match, rank, char_class.kind, peak_entropy(match.value, char_class)
        )

    matches = _find_matches(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    spans = F.transform(F.filter(matches, is_candidate), score_match)
    return F.filter(spans, lambda span: span.bits >= char_class.min_bits)


def scan_secrets(
    docs: DataFrame,
    text_col: str = "text",
    rules: Sequence[PatternRule] = PATTERN_RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column listing the text spans that likely contain a credential.

    Each span has ``start`` and ``end`` offsets (zero-based code points, end exclusive), the
    ``kind`` of the rule or class that detected it, that detector's ``rank`` (rules come first),
    and, for character classes, the peak entropy in ``bits``. Spans are sorted by start and rank,
    and spans of different kinds may overlap. Candidates containing a match for any ``allow_list``
    regex are excluded from entropy detection; the allow list does not apply to ``rules``. Patterns
    must not match the empty string.

    Each row is scanned in full and independently, so duplicate rows get identical results and an
    empty input returns no rows. Null or empty text yields no spans. Other columns pass through
    unchanged, including nulls, and an existing ``secrets`` column is overwritten.
    """
    text = F.coalesce(text_col, F.lit(""))
    span_arrays = [_pattern_spans(text, rule, rank) for rank, rule in enumerate(rules)]
    for rank, char_class in enumerate(classes, start=len(rules)):
        span_arrays.append(_entropy_spans(text, char_class, rank, allow_list))

    def compare_spans(left: Column, right: Column) -> Column:
        return F.coalesce(
            F.nullifzero(left.start - right.start), left.rank - right.rank
        )

    return docs.withColumn(
        "secrets", F.array_sort(F.concat(*span_arrays), compare_spans)
    )
