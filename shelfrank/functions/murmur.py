"""The hash that puts a term into its bucket."""

import struct

_SEED = 42
_MASK = 0xFFFFFFFF


def term_hash(term: str) -> int:
    """32-bit MurmurHash3 with each leftover byte as a word of its own, which equals ``hash()``."""
    data, state = term.encode(), _SEED
    for word in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        word = word * 0xCC9E2D51 & _MASK
        state ^= (word << 15 | word >> 17) * 0x1B873593 & _MASK
        state = ((state << 13 | state >> 19) * 5 + 0xE6546B64) & _MASK
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & _MASK
    state = (state ^ state >> 13) * 0xC2B2AE35 & _MASK
    state ^= state >> 16
    return state - (state >> 31 << 32)
