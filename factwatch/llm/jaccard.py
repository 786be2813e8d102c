"""Exact Jaccard self-join on word shingles with adaptive prefix filtering (Wang, Li and Feng, 2012).

Each set's tokens are sorted by ascending frequency. Two sets that overlap in `a` tokens then have
at least `m` matches among the first `size - a + m` of each. A longer prefix joins more postings but
requires more matches, leaving fewer candidate pairs to verify. Each set uses the `m` with the
lowest estimated cost.

Clustering avoids enumerating all pairs within a group. Sets are first compared with one pivot per
token, which groups near-duplicates in linear time. The full join then considers only pairs in
different connected components, and finds every edge between them.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from factwatch.errors import ParameterError
from factwatch.functions.fences import select_without_pushdown
from factwatch.llm.batches import map_partitions
from factwatch.llm.components import connected_components
from factwatch.llm.shingles import build_shingle_sets
from factwatch.llm.tables import prepare_for_skew_join, select_keyed_texts, settle

MAX_MATCHES = 8

# Joining one posting costs about as much as verifying this many tokens.
_TOKENS_PER_POSTING = 16

# Try more pivots while the full join would compare more than this many pairs per posting.
_PAIRS_PER_POSTING = 256

# Each shared token of a set flips one bit of a 256-bit parity bitmap. Two sets differ in at least
# as many tokens as bits, so the join can prune near misses before emitting them.
_PARITIES = tuple(f"parity_{word}" for word in range(4))

_POSTING = ("set_id", "size", "n_shared", "matches", "position", *_PARITIES)


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` (in rows) for each row.

    A text's shingle set holds its distinct sequences of `shingle_words` words, ignoring ASCII case;
    a shorter text is a single shingle. Two rows are connected if their Jaccard similarity is at
    least `percent` percent. `component_id` is the minimum `doc_id` in the connected component.

    Null or empty texts have no shingles and match nothing. Long texts are not truncated. Duplicate
    rows match like any other copies. Rows with a null `doc_id` also match, but never supply the
    `component_id`, which is null if no member has an id. Other columns are ignored.
    """
    members = _assign_rows_to_components(docs, shingle_words, percent)
    non_empty = members.filter(col("size") > 0)
    empty = members.filter(col("size") == 0)
    components = non_empty.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    singletons = empty.withColumns(
        {"component_id": col("doc_id"), "component_size": lit(1)}
    )
    return (
        non_empty.join(prepare_for_skew_join(components), "root")
        .unionByName(singletons)
        .select(
            "doc_id", col("size").alias("n_shingles"), "component_id", "component_size"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the lowest `doc_id` (nulls last) per component, preserving all columns.

    All texts without words are kept. Rows with the same id and text are deduplicated.
    """
    key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "variant").alias("key")
    singleton_key = when(col("size") == 0, key)
    components = _assign_rows_to_components(docs, shingle_words, percent).groupBy(
        "root", singleton_key
    )
    canonical_keys = components.agg(F.min(key).alias("key"))
    rows = select_keyed_texts(docs, struct("*").alias("row")).select(key, "row")
    return (
        rows.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return similar pairs as `doc_id`, `other_id` and the shingle counts `n_common` and `n_union`.

    Rows with identical sets are represented by their lowest `doc_id`, and the others are paired
    only with it. Every similar pair of distinct sets is listed, so the result can be far larger
    than the component assignments. Rows with no words or a null `doc_id` are excluded.
    """
    members, sets = _build_document_sets(
        docs.filter(col("doc_id").isNotNull()), shingle_words, percent
    )
    members = members.filter(col("size") > 0)
    canonical_ids = prepare_for_skew_join(
        members.groupBy("set_id").agg(F.min("doc_id").alias("first"))
    )
    postings = _build_prefix_postings(sets, percent).withColumn("root", col("set_id"))
    dedup_condition = col("a.set_id") < col("b.set_id")
    edges = _verified(
        _generate_candidate_pairs(postings, postings, dedup_condition, percent),
        sets,
        percent,
    )
    for side in ("one", "other"):
        edges = edges.join(canonical_ids.toDF(side, f"{side}_first"), side)
    duplicates = members.join(canonical_ids, "set_id").filter(
        col("first") < col("doc_id")
    )
    return edges.select(
        least("one_first", "other_first").alias("doc_id"),
        greatest("one_first", "other_first").alias("other_id"),
        "n_common",
        "n_union",
    ).union(
        duplicates.select(
            "first", "doc_id", "size", col("size").alias("n_union")
        ).distinct()
    )


def _build_document_sets(
    docs: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ParameterError(
            "a shingle needs a word, and the percent must be from 1 to 100"
        )
    return build_shingle_sets(select_keyed_texts(docs), shingle_words, percent)


def _assign_rows_to_components(
    docs: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return each row's key, its shingle set `size` and the `root` set of its component."""
    members, sets = _build_document_sets(docs, shingle_words, percent)
    return _with_roots(members, _find_components(sets, percent))


def _with_roots(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("root", coalesce("root", "set_id"))


def choose_prefix_scheme(
    frequencies: np.ndarray, size: int, percent: int
) -> tuple[int, int]:
    """Return the required match count and prefix length (in shared tokens) with the lowest cost.

    `frequencies` holds the frequencies of the set's shared tokens in ascending order. Each
    candidate consumes one posting per required match, which gives the estimated candidate count.
    """
    min_overlap = -(-size * percent // 100)
    min_length = len(frequencies) - min_overlap + 1
    n_postings = np.cumsum(frequencies[: min_length + MAX_MATCHES - 1] - 1)[
        min_length - 1 :
    ]
    n_candidates = n_postings / np.arange(1, len(n_postings) + 1)
    extra_tokens = int(
        np.argmin(n_postings + n_candidates * size / _TOKENS_PER_POSTING)
    )
    return extra_tokens + 1, min_length + extra_tokens


def _build_prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Return one posting per prefix token, with `position` offset by the set's unshared tokens."""

    def build_prefixes(batch: pa.RecordBatch):
        tokens = batch["tokens"]
        set_stats = zip(batch["counts"], batch["size"].to_pylist())
        matches, lengths = zip(
            *(
                choose_prefix_scheme(x.values.to_numpy(), n, percent)
                for x, n in set_stats
            )
        )
        prefixes = [
            set_tokens.values.to_numpy()[:length]
            for set_tokens, length in zip(tokens, lengths)
        ]
        columns = (
            batch["set_id"],
            batch["size"],
            tokens.value_lengths(),
            matches,
            prefixes,
        )
        return *columns, *_compute_parity_bitmap(tokens)

    schema = "set_id binary, size long, n_shared long, matches int, prefix array<long>"
    schema += "".join(f", {name} long" for name in _PARITIES)
    set_prefixes = settle(
        map_partitions(sets, lambda batches: map(build_prefixes, batches), schema),
        "prefixes",
    )
    postings = set_prefixes.select("*", posexplode("prefix").alias("at", "token"))
    position = col("size") - col("n_shared") + col("at")
    return postings.withColumn("position", position).select("token", *_POSTING)


def _compute_parity_bitmap(tokens: pa.Array) -> np.ndarray:
    words, bits = np.divmod(tokens.flatten().to_numpy() % (64 * len(_PARITIES)), 64)
    parities = np.zeros((len(_PARITIES), len(tokens)), np.int64)
    np.bitwise_xor.at(
        parities, (words, tokens.value_parent_indices().to_numpy()), 1 << bits
    )
    return parities


def _find_components(sets: DataFrame, percent: int) -> DataFrame:
    """Return the component `root` of each set (`node`) connected to a set with a lower id."""
    components = sets.select(
        col("set_id").alias("node"), col("set_id").alias("root")
    ).limit(0)

    def merge_components(
        probes: DataFrame, targets: DataFrame, pair_filter: Column
    ) -> DataFrame:
        edges = _verified(
            _generate_candidate_pairs(probes, targets, pair_filter, percent),
            sets,
            percent,
        )
        return connected_components(components.union(edges.select("one", "other")))

    singleton_columns = {"root": col("set_id"), "is_outsider": lit(True)}
    unresolved = _build_prefix_postings(sets, percent).withColumns(singleton_columns)
    n_pairs = float("inf")
    for iteration in count():
        pivots = _select_pivot_postings(unresolved.filter("is_outsider"), iteration)
        components = merge_components(pivots, unresolved, lit(True))
        unresolved = _find_cross_component_postings(
            _with_roots(unresolved.select("token", *_POSTING), components)
        )
        prev_n_pairs, (n_pairs, n_postings) = (
            n_pairs,
            unresolved.agg(F.sum("outsiders"), F.count("*")).first(),
        )
        if not n_postings:
            return components
        if n_pairs <= _PAIRS_PER_POSTING * n_postings or n_pairs > 0.9 * prev_n_pairs:
            break
    dedup_condition = ~col("b.is_outsider") | (col("a.set_id") < col("b.set_id"))
    return merge_components(
        unresolved.filter("is_outsider"), unresolved, dedup_condition
    )


def _select_pivot_postings(postings: DataFrame, iteration: int) -> DataFrame:
    """Select one pivot posting per token: by fewest unshared tokens at first, later by hash.

    Priority is assigned per set, so a group has the same pivot for all its tokens and its members
    can reach their required match count against that pivot.
    """
    n_unshared = col("size") - col("n_shared")
    priority = xxhash64("set_id", lit(iteration)) if iteration else n_unshared
    pivot = F.min(struct(priority.alias("merit"), *_POSTING, "root"))
    pivots = postings.groupBy("token").agg(pivot.alias("leader"))
    return prepare_for_skew_join(pivots.select("token", "leader.*"))


def _find_cross_component_postings(postings: DataFrame) -> DataFrame:
    """Return postings of tokens spanning several components, flagging those outside the largest."""
    tokens = (
        postings.groupBy("token", "root")
        .count()
        .groupBy("token")
        .agg(
            F.max(struct("count", "root"))["root"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter(col("outsiders") > 0)
    )
    outside_largest = col("root") != col("largest")
    flagged = postings.join(prepare_for_skew_join(tokens), "token").withColumn(
        "is_outsider", outside_largest
    )
    return settle(flagged.drop("largest"), "postings")


def _generate_candidate_pairs(
    probes: DataFrame, targets: DataFrame, pair_filter: Column, percent: int
) -> DataFrame:
    """Return cross-component set pairs that reach the lower of their required prefix matches."""
    min_overlap = expr(
        f"({percent} * (a.size + b.size) + {99 + percent}) div {100 + percent}"
    )
    min_matches = least("a.matches", "b.matches")

    def can_match(side: str) -> Column:
        in_prefix = (
            col(f"{side}.position") < col(f"{side}.size") - min_overlap + min_matches
        )
        return in_prefix & (col(f"{side}.n_shared") >= min_overlap)

    hamming_distance = sum(
        expr(f"bit_count(a.{name} ^ b.{name})") for name in _PARITIES
    )
    can_overlap = (
        col("a.n_shared") + col("b.n_shared") - hamming_distance >= 2 * min_overlap
    )
    join_condition = (
        (col("a.token") == col("b.token"))
        & (col("a.root") != col("b.root"))
        & pair_filter
    )
    return (
        probes.alias("a")
        .join(
            targets.alias("b"),
            join_condition & can_match("a") & can_match("b") & can_overlap,
        )
        .groupBy(
            # Normalize the pair order, since the probe side can differ from token to token.
            least("a.set_id", "b.set_id").alias("one"),
            greatest("a.set_id", "b.set_id").alias("other"),
            min_matches.alias("matches"),
        )
        .count()
        .filter(col("count") >= col("matches"))
        .select("one", "other")
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep pairs that meet the Jaccard threshold. Only shared tokens can be in an intersection."""
    for side in ("one", "other"):
        side_sets = sets.select("set_id", "size", "tokens").toDF(
            side, f"{side}_size", f"{side}_tokens"
        )
        pairs = pairs.join(side_sets, side)
    n_common = F.size(array_intersect("one_tokens", "other_tokens")).cast("long")
    total_size = col("one_size") + col("other_size")
    overlaps = select_without_pushdown(
        pairs, "one", "other", total_size.alias("sizes"), n_common.alias("n_common")
    )
    n_union = col("sizes") - col("n_common")
    return overlaps.withColumn("n_union", n_union).filter(
        100 * col("n_common") >= percent * n_union
    )
