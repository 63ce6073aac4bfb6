"""Brute-force reference implementations of the corpus operators."""

import itertools
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

# Secret kind -> (regex, capture group to measure, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def find_pattern_secrets(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def peak_entropy(text: str, window: int) -> float:
    window_counts = (
        Counter(text[start : start + window]) for start in range(len(text) - window + 1)
    )
    return (
        max(
            sum(n * math.log2(window / n) for n in counts.values())
            for counts in window_counts
        )
        / window
    )


def find_duplicate_spans(
    texts: dict, min_length: int, keep_first: bool
) -> dict[int, list[tuple[int, int]]]:
    positions_by_ngram = defaultdict(list)
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        for start in range(len(data) - min_length + 1):
            positions_by_ngram[data[start : start + min_length]].append((doc_id, start))
    spans = {doc_id: [] for doc_id in texts}
    duplicates = (
        positions[keep_first:]
        for positions in positions_by_ngram.values()
        if len(positions) > 1
    )
    for doc_id, start in sorted(itertools.chain.from_iterable(duplicates)):
        doc_spans = spans[doc_id]
        doc_spans.append(
            (
                (
                    doc_spans.pop()[0]
                    if doc_spans and start <= doc_spans[-1][1]
                    else start
                ),
                start + min_length,
            )
        )
    return spans


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def find_similar_pairs(
    sets: dict[int, frozenset], threshold: float
) -> list[tuple[int, int, int, int]]:
    pairs = itertools.combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs
    )
    return [
        overlap
        for overlap in overlaps
        if Fraction(*overlap[2:]) >= Fraction(str(threshold))
    ]


def components(nodes, edges) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for left, right, *_ in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}
