"""Pure-Python reference implementations of tokenization, hashing and parsing."""

import hashlib
import math
import re
import struct
from functools import cache

N_BUCKETS = 20_000


def split(text, separators):
    if text == "":
        return [""]
    offsets = [index for index, char in enumerate(text) if char in separators]
    parts = [
        text[start + 1 : stop]
        for start, stop in zip([-1, *offsets], [*offsets, len(text)])
    ]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@cache
def tokens(text):
    return split((text or "").lower(), " \t\n\x0b\f\r")


@cache
def pieces(query):
    return split(query or "", " ")


def hits(query, text):
    return sum(term in (text or "") for term in pieces(query))


@cache
def bucket(term, n_buckets=N_BUCKETS):
    """Bucket a term with 32-bit Murmur3 (seed 42), mixing each trailing byte as a signed block."""
    mask = 0xFFFFFFFF

    def rotate_left(value, bits):
        return (value << bits | value >> (32 - bits)) & mask

    data = term.encode()
    state = 42
    for block in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        state ^= rotate_left(block * 0xCC9E2D51 & mask, 15) * 0x1B873593 & mask
        state = (rotate_left(state, 13) * 5 + 0xE6546B64) & mask
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & mask
    state = (state ^ state >> 13) * 0xC2B2AE35 & mask
    state ^= state >> 16
    return (state - (state >> 31 << 32)) % n_buckets


def draw(value):
    return int(hashlib.md5(f"42:{value}".encode()).hexdigest()[:8], 16) % 100


def side(value):
    return "fit" if draw(value) < 70 else "validation"


def label(raw):
    """Parse a raw label into its status and numeric value."""
    text = (raw or "").strip(" ")
    if not text:
        return "missing", None
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) and math.isfinite(float(text)):
        return "ok", float(text)
    return "invalid", None


def parse_csv_line(line):
    """Return the field values of a CSV line, or None if it is empty or malformed."""
    if not line or "\r" in line or "\n" in line:
        return None
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "bare":
            fields[-1] += char if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare"
    return None if state == "quoted" else [field or None for field in fields]
