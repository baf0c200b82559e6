"""SHA-256 over hex digests, with states that can be kept and resumed.

A digest written in hex is 64 characters, exactly one block of SHA-256. The
state before each digest of a list is therefore a plain value of 32 bytes: it can
be stored, sent to another task and taken up there, which the states of
``hashlib`` cannot. Many lists are worked on at once.

States are arrays of shape (8, lists) and blocks of shape (16, lists).
"""

from __future__ import annotations

from math import isqrt

import numpy as np

BLOCK = 64
_HEX = np.frombuffer("".join(f"{i:02x}" for i in range(256)).encode(), ">u2")
_PRIMES = [n for n in range(2, 312) if all(n % d for d in range(2, isqrt(n) + 1))]


def _cube_root(n: int) -> int:
    """The whole part of the cube root."""
    low, high = 0, 1 << (n.bit_length() // 3 + 1)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if middle**3 <= n else (low, middle - 1)
    return low


# The first 32 bits of the fractional parts of the primes' square and cube roots.
START = np.array([isqrt(p << 64) % 2**32 for p in _PRIMES[:8]], np.uint32)
_ROUND = np.array([_cube_root(p << 96) % 2**32 for p in _PRIMES], np.uint32)


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x >> np.uint32(bits)) | (x << np.uint32(32 - bits))


def compressed(state: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The states after one more block each."""
    words = list(block)
    for i in range(16, 64):
        old, new = words[i - 15], words[i - 2]
        words.append(
            words[i - 16]
            + (_turned(old, 7) ^ _turned(old, 18) ^ (old >> np.uint32(3)))
            + words[i - 7]
            + (_turned(new, 17) ^ _turned(new, 19) ^ (new >> np.uint32(10)))
        )
    a, b, c, d, e, f, g, h = state
    for word, constant in zip(words, _ROUND, strict=True):
        first = h + (_turned(e, 6) ^ _turned(e, 11) ^ _turned(e, 25)) + (g ^ (e & (f ^ g))) + constant + word
        second = (_turned(a, 2) ^ _turned(a, 13) ^ _turned(a, 22)) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = first + second, a, b, c, d + first, e, f, g
    return state + np.stack([a, b, c, d, e, f, g, h])


def ended(state: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """The final states of lists of so many digests."""
    padding = np.zeros((16, state.shape[1]), np.uint32)
    padding[0] = 1 << 31
    padding[15] = digests * (8 * BLOCK)
    return compressed(state, padding)


def hex_blocks(text: np.ndarray) -> np.ndarray:
    """Digests in hex, as bytes one after another, as blocks."""
    return np.ascontiguousarray(text.view(">u4").reshape(-1, 16).T).astype(np.uint32)


def to_hex(state: np.ndarray) -> np.ndarray:
    """Final states as digests in hex, as bytes one after another."""
    return _HEX[packed(state)].view(np.uint8)


def packed(state: np.ndarray) -> np.ndarray:
    """States as bytes, 32 each."""
    return np.ascontiguousarray(state.T).astype(">u4").view(np.uint8).reshape(-1)


def unpacked(data: np.ndarray) -> np.ndarray:
    """States from their bytes."""
    return np.ascontiguousarray(data.view(">u4").reshape(-1, 8).T).astype(np.uint32)
