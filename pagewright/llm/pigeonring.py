"""Join keys for 64-bit fingerprints that may differ in a few bits, by the pigeonring principle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: A key holds its start segment from this bit up.
START_BIT = 57


def segments(count: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of ``count`` nearly equal segments of 64 bits."""
    cuts = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def ring_keys(bits: Column, distance: int) -> Column:
    """Keys of which any two fingerprints at most ``distance`` (1 to 15) bits apart share at least one.

    From some segment on, the first of ``distance + 1`` segments is equal and the next differs in
    one bit at most, so one of its halves is equal too. A key names the start segment,
    which half of the next it holds, and the two equal values.
    """
    def part(low: int, width: int) -> Column:
        return F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << width) - 1))

    ring, keys = segments(distance + 1), []
    for i, (low, width) in enumerate(ring):
        next_low, next_width = ring[(i + 1) % len(ring)]
        half = next_width // 2
        for side, (a, b) in enumerate(((next_low, half), (next_low + half, next_width - half))):
            value = F.shiftleft(part(low, width), b).bitwiseOR(part(a, b))
            keys.append(value + F.lit((2 * i + side) << START_BIT - 1))
    return F.array(*keys)
