"""Brute-force reference implementations of the exact operators."""

import math
import re
from collections import Counter
from itertools import combinations, groupby


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def runs(flags) -> list[tuple[int, int]]:
    groups = (
        list(group)
        for flag, group in groupby(range(len(flags)), flags.__getitem__)
        if flag
    )
    return [(group[0], group[-1] + 1) for group in groups]


def remove_duplicate_substrings(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return the removed byte spans and the remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(t[i : i + length]) for t in encoded for i in range(len(t) - length + 1)
    )
    results = []
    for text in encoded:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[hash(text[start : start + length])] > 1:
                mask[start : start + length] = b"\1" * length
        results.append(
            (runs(mask), bytes(b for b, removed in zip(text, mask) if not removed))
        )
    return results


def connected_components(
    ids: list, values: list, has_edge
) -> list[tuple[int, int | None]]:
    """Return each row's degree and the minimum non-null ID in its connected component."""
    components = [{row} for row in range(len(ids))]
    degrees = Counter()
    for a, b in combinations(range(len(ids)), 2):
        if has_edge(values[a], values[b]):
            degrees.update((a, b))
            if components[a] is not components[b]:
                components[a] |= components[b]
                for row in components[b]:
                    components[row] = components[a]
    return [
        (
            degrees[row],
            min((ids[i] for i in component if ids[i] is not None), default=None),
        )
        for row, component in enumerate(components)
    ]


def shingles(text: str | None, width: int = 5) -> set:
    words = split_on_whitespace(text)
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {" ".join(words[start : start + width]) for start in starts}


def is_similar(a: set, b: set, min_jaccard_percent: int = 80) -> bool:
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= min_jaccard_percent * (
        len(a) + len(b) - overlap
    )


def is_close(a, b, min_cosine: float = 0.9) -> bool:
    if not all(
        v and any(v) and all(x is not None and math.isfinite(x) for x in v)
        for v in (a, b)
    ):
        return False
    dot = sum(x * y for x, y in zip(a, b))
    sq_norms = sum(x * x for x in a) * sum(y * y for y in b)
    return len(a) == len(b) and dot / math.sqrt(sq_norms) >= min_cosine


def leaks(
    texts: list, items: list[tuple], width: int = 10
) -> list[tuple[int, list, list[str]]]:
    """Return the word count, contaminated word spans and matching item IDs of each text."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = {}
    for item_id, item in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(item) - width + 1, 1)) if item else []:
            ngram_index.setdefault(item[start : start + width], set()).add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    results = []
    for text in map(tokenize, texts):
        mask, matched_ids = bytearray(len(text)), set()
        for length in lengths:
            for start in range(len(text) - length + 1):
                if ids := ngram_index.get(text[start : start + length]):
                    mask[start : start + length] = b"\1" * length
                    matched_ids |= ids
        results.append((len(text), runs(mask), sorted(map(str, matched_ids - {None}))))
    return results


def find_baseline_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assign_re = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assign_re, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])
