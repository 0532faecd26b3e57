"""Prefix filtering with token combinations: any two similar sets are guaranteed to share a signature.

All sets use the same token order, rarest first. A set can miss only a limited number of a similar set's
tokens, so the two must overlap within a short prefix. Frequent tokens would produce too many candidate
pairs, so they are indexed in pairs or triples and the prefix is extended to compensate (Wang et al., "Local
Similarity Search for Unstructured Text", 2016).

Tokens are combined only within a hash bucket of their frequency class, which keeps the number of
combinations linear. Until two sets share k tokens in a bucket of arity k, all but k - 1 tokens of each
bucket are missing from the other set. The prefix ends once more would be missing than the threshold allows.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tickpress.llm.arrays import concat_ranges, run_offsets, mix64

# Document frequency bounds: tokens above the first are indexed in pairs, and above the second in triples.
CLASS_BOUNDS = (32, 4096)


def compute_prefix_signatures(
    tokens: np.ndarray,
    doc_freqs: np.ndarray,
    set_size: int,
    threshold_pct: int,
    class_bounds: Sequence[int] = CLASS_BOUNDS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and, for each, the maximum size of a similar set that can first match on it.

    The set has `set_size` tokens. `tokens` are those that also occur in other sets, and `doc_freqs` are their
    document frequencies. Two sets with a Jaccard similarity of at least `threshold_pct` percent share a
    signature for which each set is within the other's maximum size.
    """
    order = np.lexsort([tokens, doc_freqs])
    tokens, arities = tokens[order], np.searchsorted(class_bounds, doc_freqs[order]) + 1
    # The bucket count depends on the larger set of a pair, so emit signatures for each power-of-two range of its size.
    exponents = range(
        set_size.bit_length() - 1, (set_size * 100 // threshold_pct).bit_length()
    )
    chunks = [
        chunk
        for exponent in exponents
        for chunk in _generate_combination_signatures(
            tokens,
            arities,
            set_size,
            threshold_pct,
            1 << exponent,
            len(class_bounds) + 1,
        )
    ]
    signatures, max_sizes = zip(*chunks)
    return np.concatenate(signatures), np.concatenate(max_sizes)


def _generate_combination_signatures(
    tokens: np.ndarray,
    arities: np.ndarray,
    set_size: int,
    threshold_pct: int,
    size_floor: int,
    num_classes: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield signatures and maximum sizes by arity, for pairs whose larger size is in [size_floor, 2 * size_floor)."""
    # The buckets can hold at most half of such a pair's shared tokens without completing a combination.
    num_buckets = (
        size_floor * threshold_pct // (100 * max(num_classes * (num_classes - 1), 1))
    )
    if not num_buckets:
        num_buckets, arities = 1, np.ones_like(arities)
    bucket_ids = arities * num_buckets + (tokens % num_buckets).view(np.int64)
    bucket_order = np.argsort(bucket_ids, kind="stable")
    positions = np.argsort(bucket_order)
    rank_in_bucket = concat_ranges(0, np.diff(run_offsets(bucket_ids[bucket_order])))

    completes_combination = rank_in_bucket[positions] >= arities - 1
    max_overlap = len(tokens) - (
        np.cumsum(completes_combination) - completes_combination
    )
    max_size = max_overlap * (100 + threshold_pct) // threshold_pct - set_size
    in_prefix = completes_combination & (
        max_size
        >= (
            size_floor if size_floor > set_size else -(-set_size * threshold_pct // 100)
        )
    )

    signature = mix64(mix64(tokens[in_prefix]) + size_floor)
    positions = positions[in_prefix]
    arity = arities[in_prefix]
    max_size = max_size[in_prefix]
    for length in range(1, num_classes + 1):
        yield signature[arity == length], max_size[arity == length]
        num_extensions = np.where(arity > length, rank_in_bucket[positions], 0)
        positions = concat_ranges(positions - num_extensions, num_extensions)
        signature = mix64(
            np.repeat(signature, num_extensions) + tokens[bucket_order[positions]]
        )
        arity = np.repeat(arity, num_extensions)
        max_size = np.repeat(max_size, num_extensions)
