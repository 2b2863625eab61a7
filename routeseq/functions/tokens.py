"""Station tokens and fixed-length sequence arrays.

A token encodes a (line, station) pair as one integer, ``line * 1000 +
station``.  Line 0 station 0 gives 0, the same value as padding, so a
sequence's mask -- never its tokens -- tells real events from padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_STRIDE = 1000
DEFAULT_T = 128


def check_length(T: int) -> int:
    if T is None or T < 1:
        raise ValueError(f"sequence length T must be at least 1, got {T!r}")
    return T


def station_token(line: Column, station: Column, stride: int = TOKEN_STRIDE) -> Column:
    """``line * stride + station`` as INT; NULL if either part is NULL."""
    return (line * F.lit(stride) + station).cast("int")


def sequence_length(length_orig: Column, T: int = DEFAULT_T) -> tuple[Column, Column]:
    """``(length, truncated)``: the clipped length and 1 if more than T events."""
    T = check_length(T)
    length = F.least(length_orig, F.lit(T).cast("long")).cast("int")
    truncated = (length_orig > F.lit(T)).cast("int")
    return length, truncated


def clip_pad(arr: Column, T: int, pad) -> Column:
    """Cut an array to its first T elements and pad it on the right to T."""
    T = check_length(T)
    return F.slice(F.concat(arr, F.array_repeat(F.lit(pad), T)), 1, T)


def padding_mask(length: Column, T: int = DEFAULT_T) -> Column:
    """``length`` ones followed by ``T - length`` zeros."""
    T = check_length(T)
    return clip_pad(F.array_repeat(F.lit(1), length), T, 0)


def path_id(tokens: Column, T: int = DEFAULT_T) -> Column:
    """Lower-case hex SHA-256 of the first T tokens joined by ``-``, without padding."""
    T = check_length(T)
    return F.sha2(F.array_join(F.slice(tokens, 1, T).cast("array<string>"), "-"), 256)
