"""LCP-aware (longest common prefix) merge sort of byte strings (Bingmann, Sanders and Schimek 2020).

Each task sorts its records, range-partitions them by the splitters, and emits one front-coded run per partition.
The receiving task merges its runs with a loser tree that tracks each key's LCP with the last emitted key.
"""

from __future__ import annotations

import struct
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

# (key, payload)
Record = tuple[bytes, bytes]
# (LCP length with the previous key, key, payload)
SortedRecord = tuple[int, bytes, bytes]

MAX_KEY_BYTES = 0xFFFF
_HEADER = struct.Struct("<HHH")
# Marks an exhausted run. The negative LCP makes it sort after every real record.
_END_SENTINEL: SortedRecord = (-1, b"", b"")


def build_sorted_runs(
    records: Iterable[Record], splitters: Sequence[Record]
) -> Iterator[tuple[int, bytes]]:
    """Yield (partition id, front-coded run) for each non-empty partition. Splitters are inclusive lower bounds."""
    for partition_id, run in groupby(sorted(records), partial(bisect_right, splitters)):
        yield partition_id, front_encode(run)


def front_encode(records: Iterable[Record]) -> bytes:
    """Serialize sorted records, omitting the prefix each key shares with the previous key."""
    parts, previous_key = [], b""
    for key, payload in records:
        lcp = common_prefix_length(previous_key, key)
        parts += _HEADER.pack(lcp, len(key) - lcp, len(payload)), key[lcp:], payload
        previous_key = key
    return b"".join(parts)


def read_run(run: bytes) -> Iterator[SortedRecord]:
    key, offset = b"", 0
    while offset < len(run):
        lcp, suffix_len, payload_len = _HEADER.unpack_from(run, offset)
        payload_start = offset + _HEADER.size + suffix_len
        key = key[:lcp] + run[payload_start - suffix_len : payload_start]
        offset = payload_start + payload_len
        yield lcp, key, run[payload_start:offset]


def merge_runs(runs: Sequence[bytes]) -> Iterator[SortedRecord]:
    """Merge sorted runs, yielding records in key order along with their LCP with the previous key.

    Each tree node stores the loser of its comparison, and ``lcps`` holds that key's LCP with the winner.
    All losers on the last winner's path are therefore relative to the same key, so a longer LCP means
    a smaller key. Key bytes are compared only on a tie, and only beyond the known common prefix.
    """
    readers = [read_run(run) for run in runs or [b""]]
    lcps, keys, payloads = map(
        list, zip(*(next(reader, _END_SENTINEL) for reader in readers))
    )
    n_runs = len(readers)
    losers: list[int | None] = [None] * n_runs

    def sift_up(run: int) -> int | None:
        node = (n_runs + run) >> 1
        while node:
            other_run, known_lcp = losers[node], lcps[run]
            if other_run is None:
                losers[node] = run
                return None
            if lcps[other_run] > known_lcp:
                losers[node], run = run, other_run
            elif lcps[other_run] == known_lcp >= 0:
                lcp = common_prefix_length(keys[run], keys[other_run], known_lcp)
                if keys[other_run][lcp : lcp + 1] < keys[run][lcp : lcp + 1]:
                    losers[node], run = run, other_run
                lcps[losers[node]] = lcp
            node >>= 1
        return run

    for run in range(n_runs):
        winner = sift_up(run)
    while lcps[winner] >= 0:
        yield lcps[winner], keys[winner], payloads[winner]
        lcps[winner], keys[winner], payloads[winner] = next(
            readers[winner], _END_SENTINEL
        )
        winner = sift_up(winner)


def common_prefix_length(left: bytes, right: bytes, known_lcp: int = 0) -> int:
    """Return the length of the common prefix, assuming the first ``known_lcp`` bytes match."""
    end = min(len(left), len(right))
    difference = int.from_bytes(left[known_lcp:end]) ^ int.from_bytes(
        right[known_lcp:end]
    )
    return end - (difference.bit_length() + 7 >> 3)
