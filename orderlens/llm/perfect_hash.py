"""Minimal perfect hashing of 64-bit keys, with stored fingerprints.

Keys are dealt to small buckets. From the largest bucket to the smallest, each
searches for a pilot number that sends its keys to free places. A lookup hashes
the key once, reads its bucket's pilot and compares one fingerprint.
"""

from __future__ import annotations

import numpy as np

_BUCKET_KEYS = 4
_U = np.uint64


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit values."""
    x = values.astype(_U, copy=True) + _U((0x9E3779B97F4A7C15 * (salt + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pilots of the buckets, and the place of each key; ``keys`` are distinct."""
    n = len(keys)
    pilots = np.zeros(max(1, -(-n // _BUCKET_KEYS)), np.uint32)
    places = np.zeros(n, np.int64)
    if not n:
        return pilots, places
    buckets = (mix(keys) % _U(len(pilots))).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    ends = np.cumsum(np.bincount(buckets, minlength=len(pilots)))
    groups = np.split(order, ends[:-1])
    taken = np.zeros(n, bool)
    for bucket in sorted(range(len(groups)), key=lambda b: -len(groups[b])):
        members = groups[bucket]
        if not len(members):
            break
        pilot = 0
        while True:
            # many pilots at once: the last keys have few free places left
            pilots_tried = np.arange(pilot, pilot + 256, dtype=_U)
            spots = _spots(keys[members][None, :], pilots_tried[:, None], n)
            good = ~taken[spots].any(axis=1)
            if len(members) > 1:
                ordered = np.sort(spots, axis=1)
                good &= (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
            if good.any():
                chosen = int(np.argmax(good))
                pilots[bucket] = pilot + chosen
                places[members] = spots[chosen]
                taken[spots[chosen]] = True
                break
            pilot += 256
    return pilots, places


def lookup(keys: np.ndarray, pilots: np.ndarray, n: int) -> np.ndarray:
    """The place of each key; keys that were not built in get the place of another one."""
    buckets = (mix(keys) % _U(len(pilots))).astype(np.int64)
    return _spots(keys, pilots[buckets].astype(_U), n)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key that neither bucket nor place depend on."""
    return (mix(keys, 7) >> _U(32)).astype(np.uint32)


def _spots(keys: np.ndarray, pilots: np.ndarray, n: int) -> np.ndarray:
    return (mix(mix(keys, 3) ^ mix(pilots, 5)) % _U(n)).astype(np.int64)
