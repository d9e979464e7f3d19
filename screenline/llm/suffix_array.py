"""Suffix array construction by induced sorting (SA-IS), and longest common prefix (LCP) arrays.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting",
and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (both 2009). A suffix is
*S-type* if it sorts before the next one, otherwise *L-type*. An *LMS* (leftmost S-type) suffix is
an S-type suffix that follows an L-type one.
"""

import numpy as np

from screenline.llm.texts import sliding_uint64_windows

_PENDING = -1
_STEP_BITS = 15


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start offset of each suffix, in lexicographic suffix order."""
    symbols = np.zeros(len(data) + 1, np.int16)
    symbols[:-1] = np.frombuffer(data, np.uint8)
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def compute_permuted_lcp(data: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, in text order.

    If both suffixes follow the same byte, the value is reducible: the previous position's minus
    one. Only irreducible pairs are compared, eight bytes at a time.
    """
    size = len(data)
    windows = sliding_uint64_windows(data)
    positions = np.arange(size, dtype=np.int32)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    prev_bytes = np.full(size + 1, -1, np.int16)
    prev_bytes[1:] = np.frombuffer(data, np.uint8)
    prev_bytes[-1] = -2
    starts = np.flatnonzero(prev_bytes[:-1] != prev_bytes.take(predecessors))
    pred_starts = predecessors[starts].astype(np.int64)
    matched = 0
    match_ends = np.zeros(size, np.int32)
    while len(starts):
        diff_bits = windows[matched:][starts] ^ windows[matched:][pred_starts]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        equal_bytes = np.minimum(
            equal_bytes, size - matched - np.maximum(starts, pred_starts)
        )
        match_ends[starts] = starts + matched + equal_bytes
        active = np.flatnonzero(equal_bytes == 8)
        starts = starts[active]
        pred_starts = pred_starts[active]
        matched = matched + 8
    return np.maximum.accumulate(match_ends) - positions


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end in a unique zero sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffix_types(symbols)
    is_lms = is_s_type.copy()
    is_lms[0] = False
    is_lms[1:] &= ~is_s_type[:-1]
    lms_positions = np.flatnonzero(is_lms)
    sorter = _InducedSorter(symbols, is_s_type)
    approx_order = sorter.induce(lms_positions)
    sorted_lms = approx_order[np.flatnonzero(is_lms.take(approx_order))]
    ranks = _rank_lms_substrings(symbols, lms_positions, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        return sorter.induce(lms_positions.take(_sort_suffixes(ranks)))
    return sorter.induce(sorted_lms)


def _classify_suffix_types(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols takes its last position's type."""
    is_s_type = np.append(symbols[:-1] < symbols[1:], True)
    ties = np.flatnonzero(symbols[:-1] == symbols[1:])
    run_ends = np.flatnonzero(np.diff(ties, append=-1) != 1)
    is_s_type[ties] = np.repeat(
        is_s_type[ties[run_ends] + 1], np.diff(run_ends, prepend=-1)
    )
    return is_s_type


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each LMS substring (one LMS position to the next), in text order."""
    by_position = np.zeros(len(symbols), np.int32)
    by_position[lms_positions[:-1]] = np.diff(lms_positions)
    lengths = by_position.take(sorted_lms)
    first_symbols = symbols.take(sorted_lms)
    differs = np.append(
        False, (lengths[1:] != lengths[:-1]) | (first_symbols[1:] != first_symbols[:-1])
    )
    pairs, offset = np.flatnonzero(~differs)[1:], 1
    while len(pairs):
        mismatch = symbols[offset:].take(sorted_lms[pairs]) != symbols[offset:].take(
            sorted_lms[pairs - 1]
        )
        differs[pairs] = mismatch
        pairs = pairs[np.flatnonzero(~mismatch & (lengths[pairs] > offset))]
        offset = offset + 1
    by_position[sorted_lms] = np.cumsum(differs, dtype=np.int32)
    return by_position[lms_positions]


class _InducedSorter:
    """Induces the order of all suffixes from the order of the LMS suffixes."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray) -> None:
        self.symbols = symbols
        max_symbol = int(symbols.max())
        # Each symbol's bucket holds its L-type suffixes followed by its S-type suffixes.
        sizes = np.bincount(2 * symbols + is_s_type, minlength=2 * max_symbol + 2)
        self.smaller_slots = np.repeat(np.tile([False, True], max_symbol + 1), sizes)
        self.bucket_ends = np.cumsum(sizes)[1::2]
        # For suffix i, the target bucket of suffix i - 1, or 0 for none. The S-type pass runs over
        # the reversed array, so its buckets are numbered in reverse.
        self.sends_larger = np.roll(symbols * ~is_s_type, 1)
        self.sends_smaller = np.roll((max_symbol + 1 - symbols) * is_s_type, 1)
        self.sends_smaller[0] = 0

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Place LMS suffixes at their bucket ends in the given order, then run the L and S passes."""
        size = len(self.symbols)
        suffix_array = self.smaller_slots.astype(np.int32) + _PENDING
        sort_keys = np.sort(
            self.symbols.take(lms_positions).astype(np.int64) << 32
            | np.arange(len(lms_positions))
        )
        buckets = sort_keys >> 32
        cumulative_counts = np.cumsum(
            np.bincount(buckets, minlength=len(self.bucket_ends))
        )
        slots = (self.bucket_ends - cumulative_counts)[buckets] + np.arange(
            len(lms_positions)
        )
        suffix_array[slots] = lms_positions[sort_keys & 0xFFFFFFFF]
        _induce_pass(
            suffix_array, np.append(0, self.bucket_ends[:-1]), self.sends_larger
        )
        suffix_array[1:] |= self.smaller_slots[1:] * np.int32(_PENDING)
        reversed_array = suffix_array[::-1].copy()
        _induce_pass(
            reversed_array,
            np.append(0, size - self.bucket_ends[::-1]),
            self.sends_smaller,
        )
        return reversed_array[::-1].copy()


def _induce_pass(
    suffix_array: np.ndarray, bucket_heads: np.ndarray, target_buckets: np.ndarray
) -> None:
    """Scan left to right and, for each suffix i, write i - 1 to its bucket's next free slot.

    All suffixes before the first pending slot are known, so they are processed as one vectorized
    batch. Suffix 0 induces nothing, so 0 also marks an empty slot.
    """
    indices = np.arange(2**_STEP_BITS)
    cursor, batch_size = 0, 256
    while cursor < len(suffix_array):
        batch = suffix_array[cursor : cursor + batch_size]
        min_index = batch.argmin()
        if batch[min_index] == _PENDING:
            batch = batch[:min_index]
        cursor = cursor + len(batch)
        batch_size = min(2 * len(batch) + 256, 2**_STEP_BITS)
        buckets = target_buckets.take(batch)
        (source_indices,) = (buckets != 0).nonzero()
        if not len(source_indices):
            continue
        sort_keys = (
            buckets[source_indices].astype(np.int64) << _STEP_BITS | source_indices
        )
        sort_keys.sort()
        buckets = sort_keys >> _STEP_BITS
        ranks = indices[: len(sort_keys)]
        slots = np.maximum.accumulate(bucket_heads[buckets] - ranks) + ranks
        suffix_array[slots] = batch[sort_keys & (2**_STEP_BITS - 1)] - 1
        bucket_heads[buckets] = slots + 1
