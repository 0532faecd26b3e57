"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

Candidates are generated from token-combination prefixes (see `signatures`) and verified against their full
shingle sets. Clustering never expands a large group of duplicates into all of its pairs:

1. Documents with identical sets are deduplicated to one representative.
2. Each representative is compared with one hub, the most typical document that shares a signature with it.
   This connects a cluster of near duplicates with one comparison per member. If many candidates remain, a few
   are sampled at random for each document, repeating for as long as new links are found.
3. Every candidate pair that still spans two components is then compared, which makes the result exact. Each
   document's overlap with the hub gives an upper bound on the pair's overlap, so two large, similar clusters
   are expanded into pairs only if they come within a few edits of the threshold.

The full list of links is computed in a separate pass, which also compares candidates within a component.

Shingles are compared by 64-bit hashes. For two texts of 10,000 words, the probability that a collision
changes their overlap by one is below 1e-11, regardless of corpus size.
"""

import hashlib
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpress.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    run_start_mask,
    sequence_hashes,
    sliding_window_columns,
)
from tickpress.llm.corpus import (
    Corpus,
    build_corpus,
    split_by_id_bitmap,
    store,
    join_skewed_aggregate,
)
from tickpress.llm.frequencies import RepeatedNgrams, map_with_repeated_ngrams
from tickpress.llm.signatures import CLASS_BOUNDS, compute_prefix_signatures
from tickpress.llm.words import TokenizedTexts, apply_text_udf
from tickpress.operators.components import connected_components

# Random sampling passes run before the exact pass while more than this many candidates remain per posting.
CANDIDATES_PER_POSTING = 8
TRIALS_PER_PASS = 6
# When listing all links, a signature's postings are salted into slices of this size to spread them across tasks.
POSTINGS_PER_SLICE = 256

_PROFILE_SCHEMA = (
    "doc_id long, size long, private long, rare long, digest binary, typicality double, "
    "signatures array<long>, reaches array<long>"
)
_POSTING_COLUMNS = ["doc_id", "size", "reach", "typicality", "component"]


@dataclass(frozen=True)
class JaccardJoinResult:
    """The result of `jaccard_join`, which unpacks to `documents` and `links`.

    `documents`: `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and
    `representative_id` (the smallest id with an identical shingle set).
    `spanning_links`: the subset of `links` used to find the components, enough to connect each of them.
    """

    documents: DataFrame
    spanning_links: DataFrame
    _representatives: DataFrame
    _percent: int

    @cached_property
    def links(self) -> DataFrame:
        """All pairs of representatives that meet the threshold: `doc_id` < `other_id`, and their `jaccard`.

        Computed lazily, since a cluster of n distinct near duplicates has up to n * (n - 1) / 2 pairs.
        """
        return _find_all_links(self._representatives, self._percent)

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.documents, self.links))


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    class_bounds: Sequence[int] = CLASS_BOUNDS,
) -> JaccardJoinResult:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    A set holds the distinct n-grams of `shingle_words` words, with ASCII letters lowercased. A shorter text is a
    single shingle. A null text, or one without words, has an empty set and is never linked. Other columns
    are ignored, and null and duplicate ids are handled by `build_corpus`. `class_bounds` affects only performance.
    """
    return _run_jaccard_join(
        build_corpus(docs.select("doc_id", "text")),
        shingle_words,
        percent,
        class_bounds,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_join` component, preserving all columns."""
    corpus = build_corpus(docs)
    clusters = _run_jaccard_join(corpus, shingle_words, percent, CLASS_BOUNDS).documents
    duplicate_ids = store(
        clusters.filter(F.col("component_id") != F.col("doc_id")).select("doc_id")
    )
    possible_duplicates, non_duplicates = split_by_id_bitmap(corpus.rows, duplicate_ids)
    return non_duplicates.unionByName(
        possible_duplicates.join(duplicate_ids, "doc_id", "left_anti")
    )


def _run_jaccard_join(
    corpus: Corpus, shingle_words: int, percent: int, class_bounds: Sequence[int]
) -> JaccardJoinResult:
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle has at least one word, and the similarity is from 1 to 100 percent."
        )
    profiles = store(_build_profiles(corpus, shingle_words, percent, class_bounds))
    linkable = profiles.filter(F.col("digest").isNotNull())
    digest_groups = linkable.groupBy("digest").agg(
        F.min("doc_id").alias("representative_id")
    )

    def pack_shingle_sets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.tobytes() for shingles in _hash_shingles(texts, shingle_words)],
            pa.binary(),
        )

    deduplicated = linkable.join(
        digest_groups.select(F.col("representative_id").alias("doc_id")), "doc_id"
    ).drop("digest")
    with_texts = deduplicated.join(
        split_by_id_bitmap(corpus.texts, linkable)[0], "doc_id"
    )
    with_shingles = with_texts.withColumn(
        "shingles", apply_text_udf(pack_shingle_sets, "binary", F.col("text"))
    )
    representatives = store(with_shingles.drop("text"))
    spanning_links, components = _find_spanning_links(representatives, percent)

    members = join_skewed_aggregate(linkable, digest_groups, "digest").select(
        "doc_id", "size", "representative_id"
    )
    members = members.join(
        components.toDF("representative_id", "component"), "representative_id", "left"
    )
    singletons = profiles.filter(F.col("digest").isNull()).select("doc_id", "size")
    documents = members.unionByName(singletons, allowMissingColumns=True).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "representative_id", "doc_id").alias("component_id"),
        F.coalesce("representative_id", "doc_id").alias("representative_id"),
    )
    return JaccardJoinResult(documents, spanning_links, representatives, percent)


def _hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = TokenizedTexts(texts, fold=True)
    word_hashes, shingle_sets = words.hashes(), []
    window_hashes = sequence_hashes(sliding_window_columns(word_hashes, shingle_words))
    for start, end in itertools.pairwise(words.bounds.tolist()):
        if end - start >= shingle_words:
            shingles = np.sort(window_hashes[start : end - shingle_words + 1])
            shingle_sets.append(shingles[run_start_mask(shingles)])
        else:
            shingle_sets.append(
                sequence_hashes(
                    sliding_window_columns(word_hashes[start:end], max(end - start, 1))
                )
            )
    return shingle_sets


def _build_profiles(
    corpus: Corpus, shingle_words: int, percent: int, class_bounds: Sequence[int]
) -> DataFrame:
    """Compute each document's set `size` and its counts of `private` (unshared) and `rare` shared shingles.

    Documents with enough shared shingles to be linked also get a digest and signatures.
    """

    def extract_shingles(block: pa.RecordBatch):
        shingle_sets = _hash_shingles(block["text"], shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        digests = [hashlib.sha256(shingles).digest() for shingles in shingle_sets]
        return (
            np.concatenate(shingle_sets),
            lengths_to_row_indices(sizes),
            (block["doc_id"].to_numpy(), sizes, digests),
        )

    def build_block_profiles(block_state: tuple, repeats: RepeatedNgrams) -> pa.Table:
        ids, sizes, digests = block_state
        n_shared = np.bincount(repeats.marks, minlength=len(ids))
        doc_order = np.argsort(repeats.marks)
        offsets = lengths_to_offsets(n_shared)
        is_linkable = (sizes > 0) & (100 * n_shared >= percent * sizes)
        signatures = [np.empty(0, np.uint64)] * len(ids)
        max_match_sizes = [np.empty(0, np.int64)] * len(ids)
        # Ids ascend within a block, so only the first document with a given set can become its representative.
        for row in {
            digests[row]: row for row in np.flatnonzero(is_linkable)[::-1]
        }.values():
            indices = doc_order[offsets[row] : offsets[row + 1]]
            result = compute_prefix_signatures(
                repeats.names[indices],
                repeats.counts[indices],
                int(sizes[row]),
                percent,
                class_bounds,
            )
            signatures[row], max_match_sizes[row] = result
        signature_offsets = lengths_to_offsets(
            [len(values) for values in max_match_sizes]
        )
        log_count_sums = np.bincount(repeats.marks, np.log(repeats.counts), len(ids))
        profiles = {
            "doc_id": ids,
            "size": sizes,
            "private": sizes - n_shared,
            "rare": np.bincount(
                repeats.marks[repeats.counts <= class_bounds[0]], minlength=len(ids)
            ),
            "digest": pa.array(digests, pa.binary(), mask=~is_linkable),
            "typicality": log_count_sums / np.maximum(sizes, 1),
            "signatures": to_list_array(
                np.concatenate(signatures).view(np.int64), signature_offsets
            ),
            "reaches": to_list_array(
                np.concatenate(max_match_sizes), signature_offsets
            ),
        }
        return pa.table(profiles)

    return map_with_repeated_ngrams(
        corpus.texts,
        extract_shingles,
        build_block_profiles,
        _PROFILE_SCHEMA,
        expected_keys=corpus.n_bytes // 6,
        mark_type=np.uint16,
    )


def _build_postings(representatives: DataFrame) -> DataFrame:
    """Explode to one row per document and signature, with each document initially in its own component."""
    entries = F.inline(F.arrays_zip("signatures", "reaches")).alias(
        "signature", "reach"
    )
    return representatives.select(
        "doc_id", "size", "typicality", F.col("doc_id").alias("component"), entries
    )


def _find_all_links(representatives: DataFrame, percent: int) -> DataFrame:
    """Return every similar pair, including pairs already connected through other links."""
    postings = store(
        _filter_cross_component_postings(
            _build_postings(representatives), F.col("typicality")
        )
    )
    pairs = _generate_remaining_pairs(postings, representatives, percent, grouped=False)
    return store(_verify_pairs(pairs, representatives, percent))


def _find_spanning_links(
    representatives: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return links that span the components, and the `component` of each linked document."""
    postings = _build_postings(representatives)
    candidate_budget = CANDIDATES_PER_POSTING * postings.count()
    postings = _filter_cross_component_postings(postings, F.col("typicality"))
    links = store(
        _verify_pairs(_generate_hub_pairs(postings), representatives, percent)
    )
    for attempt in itertools.count():
        components = _find_connected_components(links)
        relabelled = postings.drop("component", "hub", "members").join(
            components, "doc_id", "left"
        )
        relabelled = relabelled.withColumn(
            "component", F.coalesce("component", "doc_id")
        )
        postings = store(
            _filter_cross_component_postings(relabelled, F.col("typicality"))
        )
        n_candidates = (
            postings.filter(F.col("component") != F.col("hub.component"))
            .agg(F.sum("members"))
            .first()[0]
        )
        if not n_candidates:
            return links, components
        if n_candidates <= candidate_budget:
            break
        new_links = store(
            _verify_pairs(
                _sample_candidate_pairs(postings, attempt), representatives, percent
            )
        )
        if new_links.isEmpty():
            break
        links = links.unionByName(new_links)
    new_links = store(
        _verify_pairs(
            _generate_remaining_pairs(postings, representatives, percent),
            representatives,
            percent,
        )
    )
    links = links.unionByName(new_links)
    return links, (
        components if new_links.isEmpty() else _find_connected_components(links)
    )


def _filter_cross_component_postings(
    postings: DataFrame, hub_score: Column
) -> DataFrame:
    """Keep postings that could still merge two components, adding their signature's `hub` and `members` count."""
    signature_stats = postings.groupBy("signature").agg(
        F.max(F.struct(hub_score.alias("merit"), *_POSTING_COLUMNS)).alias("hub"),
        (F.min("component") != F.max("component")).alias("mixed"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.count("*").alias("members"),
    )
    joined = join_skewed_aggregate(
        postings, signature_stats.filter("mixed"), "signature"
    )
    in_size_range = (F.col("reach") >= F.col("least_size")) & (
        F.col("size") <= F.col("most_reach")
    )
    return joined.filter(in_size_range).select(
        "signature", *_POSTING_COLUMNS, "hub", "members"
    )


def _generate_hub_pairs(postings: DataFrame) -> DataFrame:
    """Pair each document with its highest-scoring candidate hub."""
    best_hubs = (
        postings.filter(_is_candidate(F.col("hub")))
        .groupBy("doc_id")
        .agg(F.max("hub").alias("other"))
    )
    return _distinct_pairs(best_hubs)


def _sample_candidate_pairs(postings: DataFrame, seed: int) -> DataFrame:
    """Pair each document with a few random candidates, to connect clusters that did not match their hub."""
    with_random_hubs = _filter_cross_component_postings(
        postings.drop("hub", "members"), F.xxhash64("doc_id", "signature", F.lit(seed))
    )
    candidates = with_random_hubs.filter(_is_candidate(F.col("hub"))).select(
        "doc_id", F.struct("hub.doc_id").alias("other")
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("doc_id", "other"))
    )
    return _distinct_pairs(
        candidates.distinct()
        .withColumn("turn", rank)
        .filter(F.col("turn") <= TRIALS_PER_PASS)
    )


def _generate_remaining_pairs(
    postings: DataFrame, representatives: DataFrame, percent: int, grouped: bool = True
) -> DataFrame:
    """Generate all cross-component candidate pairs whose hub overlaps allow them to meet the threshold.

    Two sets share at most the smaller of their shingle counts inside the hub, and likewise outside it. Postings are
    bucketed (`ring`) by both counts as a percentage of hub size. Buckets are paired first and then expanded to their
    members. A bucket belongs to one component or, if `grouped` is false, to one slice of the signature's postings.
    """
    overlap_percents = (
        F.floor(100 * F.col(name) / F.col("hub.size")).alias(name)
        for name in ("inside", "outside")
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("members") / POSTINGS_PER_SLICE))
    bucket = F.struct(
        (F.col("component") if grouped else salt).alias("side"), *overlap_percents
    ).alias("ring")
    overlaps = _with_hub_overlaps(postings, representatives, percent)
    members = store(
        overlaps.select("signature", bucket, "inside", "outside", *_POSTING_COLUMNS)
    )

    max_aggs = (F.max(name).alias(name) for name in ("inside", "outside", "reach"))
    buckets = members.groupBy("signature", "ring").agg(
        *max_aggs, F.min("size").alias("size")
    )
    bucket_pairs = buckets.join(
        buckets.select("signature", F.struct("*").alias("other")), "signature"
    )
    max_overlap = F.least("inside", "other.inside") + F.least(
        "outside", "other.outside"
    )
    can_meet_threshold = (100 + percent) * max_overlap >= percent * (
        F.col("size") + F.col("other.size")
    )
    ordered_pairs = bucket_pairs.filter(
        "ring.side < other.ring.side" if grouped else "ring <= other.ring"
    )
    candidate_buckets = ordered_pairs.filter(
        can_meet_threshold & _passes_size_filter(F.col("other"))
    )
    candidate_buckets = candidate_buckets.selectExpr(
        "signature", "ring", "other.ring AS other_ring"
    )
    other_members = members.select(
        "signature",
        F.col("ring").alias("other_ring"),
        F.struct(*_POSTING_COLUMNS).alias("other"),
    )
    pairs = candidate_buckets.join(members, ["signature", "ring"]).join(
        other_members, ["signature", "other_ring"]
    )
    return _distinct_pairs(pairs.filter(_is_candidate(F.col("other"))))


def _with_hub_overlaps(
    postings: DataFrame, representatives: DataFrame, percent: int
) -> DataFrame:
    """Add each posting's shingle count `inside` its hub and an upper bound on its shareable shingles `outside` it.

    A pair only needs to be found under its first shared signature. The bound can therefore exclude private
    shingles as well as earlier rare ones, since each rare shingle is a signature itself.
    """
    hub_pairs = postings.withColumn("other_id", F.col("hub.doc_id"))
    hub_similarities = (
        _verify_pairs(
            hub_pairs.select("doc_id", "other_id").distinct(),
            representatives,
            percent=0,
        )
        .join(representatives.select("doc_id", "private", "rare"), "doc_id")
        .join(
            representatives.selectExpr("doc_id AS other_id", "rare AS rare_in_hub"),
            "other_id",
        )
    )
    inside = F.expr("bigint(rint(jaccard * (size + hub.size) / (1 + jaccard)))")
    n_preceding = (
        F.col("size")
        - F.col("private")
        - F.ceil((F.col("reach") + F.col("size")) * percent / (100 + percent))
    )
    n_unshared = F.col("private") + F.greatest(
        F.least("rare", n_preceding) - F.col("rare_in_hub"), F.lit(0)
    )
    overlap_columns = {
        "inside": inside,
        "outside": F.greatest(F.col("size") - inside - n_unshared, F.lit(0)),
    }
    return hub_pairs.join(hub_similarities, ["doc_id", "other_id"]).withColumns(
        overlap_columns
    )


def _passes_size_filter(other: Column) -> Column:
    return (other["size"] <= F.col("reach")) & (F.col("size") <= other["reach"])


def _is_candidate(other: Column) -> Column:
    return _passes_size_filter(other) & (other["component"] != F.col("component"))


def _distinct_pairs(df: DataFrame) -> DataFrame:
    id_cols = ["doc_id", "other.doc_id"]
    return df.select(
        F.least(*id_cols).alias("doc_id"), F.greatest(*id_cols).alias("other_id")
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, representatives: DataFrame, percent: int
) -> DataFrame:
    """Compute Jaccard similarity on the full shingle sets and keep the pairs that meet the threshold."""

    def count_overlap(left: bytes, right: bytes) -> int:
        merged = np.sort(np.frombuffer(left + right, np.uint64))
        return np.count_nonzero(merged[1:] == merged[:-1])

    def verify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        set_pairs = zip(batch["shingles"], batch["other_shingles"])
        intersection = np.array(
            [count_overlap(left.as_py(), right.as_py()) for left, right in set_pairs],
            np.int64,
        )
        union = batch["size"].to_numpy() + batch["other_size"].to_numpy() - intersection
        scored = batch.select(["doc_id", "other_id"]).append_column(
            "jaccard", pa.array(intersection / union)
        )
        return scored.filter(100 * intersection >= percent * union)

    shingle_sets = representatives.select("doc_id", "size", "shingles")
    joined = pairs.join(shingle_sets, "doc_id").join(
        shingle_sets.toDF("other_id", "other_size", "other_shingles"), "other_id"
    )
    return joined.mapInArrow(
        lambda batches: map(verify_batch, batches),
        "doc_id long, other_id long, jaccard double",
    )


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Label each linked `doc_id` with the smallest id in its `component`."""
    labels = store(connected_components(links.select("doc_id", "other_id")))
    min_ids = labels.groupBy("component").agg(F.min("node").alias("least"))
    return join_skewed_aggregate(labels, min_ids, "component").selectExpr(
        "node AS doc_id", "least AS component"
    )
