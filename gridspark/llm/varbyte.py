"""Stream VByte (Lemire, Kurz and Rupp, 2018): unsigned 32-bit integers in one to four bytes each.

Lengths are stored separately from the data, as two bits each and four per control byte. Finding
value boundaries never requires reading a data byte, so decoding is a lookup of each control byte in
small tables followed by one gather.
"""

import numpy as np

from gridspark.llm.arrays import unaligned_view, lengths_to_offsets, concat_ranges

GROUP_SIZE = 4

_SHIFTS = 2 * np.arange(GROUP_SIZE)
# Lookup tables indexed by control byte: each value's length, offset and mask, and the total length.
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_STARTS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype(np.uint32)
_TOTALS = _LENGTHS.sum(axis=1)


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the row offsets into the control bytes, given the number of values in each row."""
    return lengths_to_offsets(-(-counts // GROUP_SIZE))


def encode(
    offsets: np.ndarray, values: np.ndarray
) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Encode rows into a control stream and a data stream, each an (offsets, bytes) pair.

    Rows are zero-padded to whole groups, so they can be decoded alone or concatenated in any order.
    """
    counts = np.diff(offsets)
    padded = np.insert(
        values.astype("<u4"), np.repeat(offsets[1:], -counts % GROUP_SIZE), 0
    )
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(length_codes[i::GROUP_SIZE] << 2 * i for i in range(GROUP_SIZE))
    is_used = np.tri(4, dtype=bool).take(length_codes, axis=0).ravel()
    groups = group_offsets(counts)
    return (groups, control), (
        lengths_to_offsets(_TOTALS[control])[groups],
        padded.view(np.uint8)[is_used],
    )


def decode(counts: np.ndarray, control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode consecutive rows into a flat array. `counts` gives the number of values in each row."""
    positions = lengths_to_offsets(_TOTALS[control])[:-1, None] + _STARTS.take(
        control, axis=0
    )
    padded = unaligned_view(data, "<u4")[positions] & _MASKS.take(control, axis=0)
    padding_indices = concat_ranges(
        GROUP_SIZE * group_offsets(counts)[:-1] + counts, -counts % GROUP_SIZE
    )
    return np.delete(padded.ravel(), padding_indices)
