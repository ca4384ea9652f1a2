"""An exact Jaccard self-join on word shingles, using the grouped prefix join of Bouros et al. (2012).

Identical sets are deduplicated first. Sets with the same prefix and size then form one *group*.
Group pairs are pruned with the prefix, positional and size filters, and only the remaining
candidate pairs are expanded into their members and verified.

Groups are shuffled in *tiles* of bounded size. Groups with the same most frequent prefix shingle
share a tile, and are salted across more tiles as needed. Each task joins two tiles, so a cluster of
near-duplicates never has to fit in one task. A task receives shingles only for the groups whose
prefixes pass the filters against the other tile.

A document's set holds its distinct sequences of ``width`` words, with A-Z lowercased, as 64-bit
hashes. A document with fewer words has one shingle for the whole sequence. Null or blank text has
the empty set and matches nothing. Every input row produces one output row, even if its id is null
or duplicated, and other columns are ignored. Long texts are not truncated, and empty input
produces no rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.arrays import (
    changes,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from tillbook.llm.cells import ColumnBatch, make_table_converter
from tillbook.llm.corpus import (
    DOCUMENT_KEY,
    ShuffleCleanupStaging,
    document_key_columns,
    doc_id_from_key,
    materialize_result,
)
from tillbook.llm.shingle_prefixes import store_prefixes
from tillbook.operators.components import find_local_components, converge_to_stars
from tillbook.operators.lookup import salted_left_join
from tillbook.storage.scratch import Staging

# Fixed per-member overhead, added to the shingle count when sizing a tile.
_MEMBER_WEIGHT = 256
# The time to verify two tiles of near-duplicates is quadratic in this value.
_MEMBERS_PER_TILE = 128
# Per-task limits for salted joins: replicas of one tile, and postings probed for one shingle.
_COPIES_PER_TASK = 64
_POSTINGS_PER_TASK = 256

_PREFIX_EXPR = "slice(shared, 1, int(n_prefix))"


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for matching two documents. The last two fields control task size and do not affect results."""

    width: int = 5
    threshold: float = 0.8
    shingles_per_shard: int = 2_000_000
    shingles_per_tile: int = 250_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError("The width must be positive, and the threshold in (0, 1].")

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


DEFAULT_SIMILARITY = SimilarityConfig()


class JaccardJoinResult(NamedTuple):
    """``members`` has columns ``doc_id, n_shingles, set_id``; ``links`` has ``set_a, set_b, jaccard``.

    Documents with the same ``set_id`` have identical sets. It may be null for documents with no matches.
    """

    members: DataFrame
    links: DataFrame


class _Tile:
    """A tile stored as arrays indexed by member, by group, and by each group's prefix shingles."""

    def __init__(self, members: pa.Table, threshold: Fraction):
        members = members.sort_by("group_no")
        self.set_ids = members["set_id"].to_numpy()
        self.member_sizes = members["n_shingles"].to_numpy()
        self.shared, self.n_shared = flatten_lists(members["shared"].combine_chunks())
        self.shared_offsets = lengths_to_offsets(self.n_shared)

        group_starts = np.flatnonzero(changes(members["group_no"].to_numpy()))
        self.member_offsets = np.append(group_starts, members.num_rows)
        self.n_members, self.sizes = (
            np.diff(self.member_offsets),
            self.member_sizes[group_starts],
        )

        n_prefix = members["n_prefix"].to_numpy()[group_starts]
        self.prefix = self.shared[
            concat_ranges(self.shared_offsets[group_starts], n_prefix)
        ]
        self.prefix_offsets = lengths_to_offsets(n_prefix)
        self.prefix_group = lengths_to_segment_ids(n_prefix)
        remaining = self.n_shared[group_starts][self.prefix_group] - concat_ranges(
            0, n_prefix
        )
        self.reach = (
            _scaled_max_match_size(remaining, self.sizes[self.prefix_group], threshold)
            // threshold.numerator
        )


def _scaled_max_match_size(
    remaining: Column | np.ndarray, size: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    """Return the size of the largest set that can match this one using only its ``remaining`` shingles.

    The result is scaled by the threshold's numerator so that it stays an integer.
    """
    return (
        remaining * (threshold.numerator + threshold.denominator)
        - size * threshold.numerator
    )


def _candidate_group_pairs(
    left: _Tile, right: _Tile
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left group with the right groups that pass the prefix, positional and size filters."""
    sort_order = np.argsort(right.prefix)
    hit_starts = np.searchsorted(right.prefix[sort_order], left.prefix)
    n_hits = (
        np.searchsorted(right.prefix[sort_order], left.prefix, "right") - hit_starts
    )
    for group, size in enumerate(left.sizes):
        span = slice(*left.prefix_offsets[group : group + 2])
        hits = sort_order[concat_ranges(hit_starts[span], n_hits[span])]
        hit_groups = right.prefix_group[hits]
        mask = (size <= right.reach[hits]) & (
            right.sizes[hit_groups] <= np.repeat(left.reach[span], n_hits[span])
        )
        if mask.any():
            yield group, np.flatnonzero(np.bincount(hit_groups[mask]))


def _verify_candidates(
    members: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join two tiles and return their set ids, the matching pairs as indices into those ids, and the similarities."""
    left = _Tile(
        members.filter(pc.equal(members["tile"], members["tile_a"])), threshold
    )
    is_self_join = members["tile_a"][0] == members["tile_b"][0]
    right = (
        left
        if is_self_join
        else _Tile(
            members.filter(pc.equal(members["tile"], members["tile_b"])), threshold
        )
    )
    codes, shingles = pd.factorize(np.concatenate([left.shared, right.shared]))
    left_codes, right_codes = np.split(codes, [len(left.shared)])

    last_seen_in = np.full(len(shingles), -1, np.int32)
    pairs = [np.zeros((0, 2), np.int64)]
    similarities = [np.zeros(0)]
    for group, right_groups in _candidate_group_pairs(left, right):
        right_members = concat_ranges(
            right.member_offsets[right_groups], right.n_members[right_groups]
        )
        for member in range(*left.member_offsets[group : group + 2]):
            candidates = (
                right_members[right_members > member] if is_self_join else right_members
            )
            last_seen_in[
                left_codes[slice(*left.shared_offsets[member : member + 2])]
            ] = member
            candidate_codes = right_codes[
                concat_ranges(
                    right.shared_offsets[candidates], right.n_shared[candidates]
                )
            ]
            intersection = segment_sums(
                last_seen_in[candidate_codes] == member, right.n_shared[candidates]
            )
            union = left.sizes[group] + right.member_sizes[candidates] - intersection
            is_match = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            matches = candidates[is_match] + (0 if is_self_join else len(left.set_ids))
            pairs.append(np.column_stack([np.full(len(matches), member), matches]))
            similarities.append(intersection[is_match] / union[is_match])
    return (
        np.concatenate([left.set_ids, right.set_ids]),
        np.concatenate(pairs),
        np.concatenate(similarities),
    )


@dataclass(frozen=True)
class _CandidateSets:
    """The distinct sets that may match another set.

    Grouping and tiling use only the metadata rows in ``light``. The ``shingles`` stay in staging,
    possibly duplicated once per block, until a tile pair needs them.
    """

    light: DataFrame
    shingles: DataFrame
    similarity: SimilarityConfig
    staging: Staging

    def _dealt(
        self,
        df: DataFrame,
        keys: list[str],
        hash_col: Column | str,
        target_weight: float,
    ) -> DataFrame:
        """Add a salt column, ``part``, that splits each key into ``n_parts`` buckets of about ``target_weight``."""
        part_counts = df.groupBy(*keys).agg(
            ceil(F.sum("weight") / target_weight).alias("n_parts")
        )
        return salted_left_join(df, part_counts, keys).withColumn(
            "part", pmod(xxhash64(hash_col), "n_parts")
        )

    def groups(self, metadata: DataFrame) -> DataFrame:
        """Group sets with the same prefix and size into ``members`` arrays, and assign each group a ``tile``.

        A group is split only if it would fill more than a quarter of a tile.
        """
        tile_keys = ["neighbourhood", "settled"]
        limit = self.similarity.shingles_per_tile
        group_keys = [*tile_keys, "n_shingles", "n_shared", "prefix_id"]
        groups = (
            self._dealt(metadata, group_keys, "set_id", limit / 4)
            .groupBy(*group_keys, "part")
            .agg(
                sort_array(collect_list("set_id")).alias("members"),
                F.sum("weight").alias("weight"),
            )
        )
        tiled = self._dealt(
            self.staging.write(groups.drop("part")),
            tile_keys,
            struct("prefix_id", "members"),
            limit,
        )
        id_columns = {
            "tile": xxhash64(*tile_keys, "part"),
            "group_no": monotonically_increasing_id(),
        }
        return self.staging.write(
            tiled.withColumns(id_columns).withColumnRenamed("n_parts", "n_tiles")
        )

    def _postings(self, groups: DataFrame) -> DataFrame:
        """Return one row per group and prefix shingle, with the scaled ``size`` and max match size (``reach``)."""
        prefixes = self.shingles.selectExpr(
            "set_id", f"{_PREFIX_EXPR} AS prefix"
        ).distinct()
        representatives = groups.withColumn("set_id", col("members")[0]).join(
            prefixes, "set_id"
        )
        threshold = self.similarity.ratio
        size = col("n_shingles")
        max_size = _scaled_max_match_size(
            col("n_shared") - col("skipped"), size, threshold
        )
        return representatives.select(
            "*", posexplode("prefix").alias("skipped", "shingle")
        ).select(
            "shingle",
            "settled",
            "tile",
            "group_no",
            (size * threshold.numerator).alias("size"),
            max_size.alias("reach"),
        )

    def candidates(self, groups: DataFrame) -> DataFrame:
        """Pair each ``group_no`` with the ``other`` tiles in which a group may pass the filters against it.

        Each posting is first checked against the bounds of a whole settled component, or of all unsettled
        sets, and only then against their tiles. Tiles of the same settled component are never compared.
        """
        postings = self.staging.write(self._postings(groups))
        targets = postings.selectExpr(
            "shingle", "settled AS family", "tile AS other", "size", "reach"
        )
        bounds = F.min("size").alias("least"), F.max("reach").alias("widest")
        may_match = expr("size <= widest AND least <= reach")

        only_tile = when(F.min("other") == F.max("other"), F.min("other")).alias(
            "only_tile"
        )
        with_bounds = salted_left_join(
            postings,
            targets.groupBy("shingle", "family").agg(*bounds, only_tile),
            ["shingle"],
        )
        is_external = expr(
            "(settled = '' OR settled != family) AND tile IS DISTINCT FROM only_tile"
        )
        filtered = self.staging.write(
            with_bounds.where(may_match & is_external).select(
                *postings.columns, "family"
            )
        )
        tile_bounds = targets.groupBy("shingle", "family", "other").agg(*bounds)
        joined = salted_left_join(
            filtered, tile_bounds, ["shingle", "family"], _POSTINGS_PER_TASK
        )
        return (
            joined.where(may_match & (col("tile") != col("other")))
            .select("group_no", "other")
            .distinct()
        )

    def around_hubs(self, groups: DataFrame) -> DataFrame:
        """Like ``candidates``, but pair each tile only with the hub (lowest tile id) of each of its prefix shingles.

        The number of pairs is linear in the size of a near-duplicate cluster.
        """
        postings = self.staging.write(
            self._postings(groups).select("shingle", "tile").distinct()
        )
        hubs = postings.groupBy("shingle").agg(F.min("tile").alias("other"))
        pairs = (
            salted_left_join(postings, hubs, ["shingle"])
            .where("other < tile")
            .select("tile", "other")
            .distinct()
        )
        symmetric = self.staging.write(
            pairs.selectExpr("stack(2, tile, other, other, tile) AS (tile, other)")
        )
        return salted_left_join(
            symmetric, groups.select("tile", "group_no"), ["tile"], _COPIES_PER_TASK
        ).drop("tile")

    def join(
        self,
        groups: DataFrame,
        candidates: DataFrame,
        func: Callable[[pa.Table], ColumnBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each tile with multiple members, and to the candidate members of each tile pair."""
        tiles = (
            groups.groupBy("tile")
            .agg(F.sum(F.size("members")).alias("n_members"))
            .where("n_members > 1")
        )
        intra_tile = groups.join(tiles, "tile", "left_semi").withColumn(
            "other", col("tile")
        )
        members = intra_tile.unionByName(
            groups.join(candidates, "group_no")
        ).selectExpr(
            "least(tile, other) AS tile_a",
            "greatest(tile, other) AS tile_b",
            "tile",
            "group_no",
            "explode(members) AS set_id",
        )
        with_shingles = self.staging.write(members).join(
            self.shingles.repartition("set_id").distinct(), "set_id"
        )
        to_table = make_table_converter(schema)
        return with_shingles.groupBy("tile_a", "tile_b").applyInArrow(
            lambda tile_pair: to_table(func(tile_pair)), schema
        )

    def spanning_edges(self, groups: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return a spanning forest of each tile pair's matches: the same connectivity with fewer edges than members."""
        threshold = self.similarity.ratio

        def build_spanning_forest(tile_pair: pa.Table) -> ColumnBatch:
            set_ids, pairs, _ = _verify_candidates(tile_pair, threshold)
            return {
                column: set_ids[indices]
                for column, indices in find_local_components(pairs).items()
            }

        return self.join(
            groups, candidates, build_spanning_forest, "node string, parent string"
        )


def _deduplicate_sets(
    staging: Staging, docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, _CandidateSets]:
    """Return every document with its ``set_id``, and the distinct candidate sets."""
    prefixed = store_prefixes(
        staging, docs, similarity.width, similarity.ratio, similarity.shingles_per_shard
    )
    candidates = prefixed.where(isnotnull("neighbourhood"))
    metadata = candidates.selectExpr(
        "set_id",
        "n_shingles",
        "neighbourhood",
        f"xxhash64({_PREFIX_EXPR}) AS prefix_id",
        "bigint(size(shared)) AS n_shared",
        f"greatest(n_shared + {_MEMBER_WEIGHT}, {similarity.shingles_per_tile // _MEMBERS_PER_TILE}) AS weight",
        "'' AS settled",
    )
    shingles = candidates.select("set_id", "n_shingles", "n_prefix", "shared")
    sets = _CandidateSets(
        staging.write(metadata.distinct()), shingles, similarity, staging
    )
    return prefixed.select(*DOCUMENT_KEY, "n_shingles", "set_id"), sets


def _with_root(sets: DataFrame, roots: DataFrame) -> DataFrame:
    joined = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("root", coalesce("parent", "set_id")).drop("parent")


def _find_component_roots(sets: _CandidateSets) -> DataFrame:
    """Return each ``set_id`` with the ``root`` of its connected component.

    Clusters that span several tiles are first connected through hub tiles, in linear time. Sets found
    to be in one large component are marked ``settled`` and get dedicated tiles, which need not be
    compared with each other.
    """
    groups = sets.groups(sets.light)
    skewed_groups = groups.where("n_tiles > 1")
    known_edges = sets.light.selectExpr("set_id AS node", "set_id AS parent").limit(0)
    if not skewed_groups.isEmpty():
        known_edges = converge_to_stars(
            sets.staging,
            sets.spanning_edges(skewed_groups, sets.around_hubs(skewed_groups)),
        )
        with_roots = _with_root(sets.light, known_edges)
        is_large = F.sum("weight") > sets.similarity.shingles_per_tile
        flagged = salted_left_join(
            with_roots,
            with_roots.groupBy("root").agg(is_large.alias("is_large")),
            ["root"],
        )
        settled_root = when(col("is_large"), col("root")).otherwise("")
        groups = sets.groups(
            sets.staging.write(flagged.withColumn("settled", settled_root))
        )
    edges = sets.spanning_edges(groups, sets.candidates(groups))
    return _with_root(
        sets.light.select("set_id"),
        converge_to_stars(sets.staging, edges.union(known_edges)),
    )


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's key and ``n_shingles``, with its component's ``first`` document and ``size``."""
    with ShuffleCleanupStaging(docs.sparkSession) as staging:
        members, sets = _deduplicate_sets(staging, docs, similarity)
        members = members.withColumn(
            "own", struct(isnull(doc_id_from_key()).alias("no_id"), *DOCUMENT_KEY)
        )
        roots = _find_component_roots(sets)
        with_roots = staging.write(
            salted_left_join(members.where(isnotnull("set_id")), roots, ["set_id"])
        )
        components = with_roots.groupBy("root").agg(
            F.min("own").alias("first"), count("*").alias("size")
        )
        clustered = salted_left_join(with_roots, components, ["root"]).drop("root")
        singletons = members.where(isnull("set_id")).withColumns(
            {"first": col("own"), "size": lit(1)}
        )
        return materialize_result(
            clustered.unionByName(singletons).drop("own", "set_id")
        )


def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return one row per document: ``doc_id, n_shingles, component_id, component_size``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, including the document's own.
    It is null only if every id in the component is null.
    """
    clustered = _cluster_documents(docs, similarity).select(
        doc_id_from_key(), "n_shingles", "first.id_key", "size"
    )
    return clustered.select(
        "doc_id",
        "n_shingles",
        doc_id_from_key().alias("component_id"),
        col("size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the document with the smallest id in each component, and only one of its rows if it is duplicated."""
    canonical_keys = (
        _cluster_documents(docs, similarity)
        .select("first.id_key", "first.text_key")
        .distinct()
    )
    keyed = docs.select(*document_key_columns(), struct("*").alias("row"))
    tiebreaker = col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(tiebreaker)
    )
    deduplicated = keyed.withColumn("turn", row_number).where("turn = 1")
    return deduplicated.join(canonical_keys, list(DOCUMENT_KEY)).select("row.*")


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> JaccardJoinResult:
    """Return each matching pair of distinct sets once, with the mapping from documents to sets.

    The number of pairs is quadratic in the size of a near-duplicate cluster. If only the connected
    components are needed, ``jaccard_components`` finds them without materializing the pairs.
    """
    threshold = similarity.ratio

    def list_links(tile_pair: pa.Table) -> ColumnBatch:
        set_ids, pairs, similarities = _verify_candidates(tile_pair, threshold)
        id_pairs = np.sort(set_ids[pairs], axis=1)
        return {
            "set_a": id_pairs[:, 0],
            "set_b": id_pairs[:, 1],
            "jaccard": similarities,
        }

    with ShuffleCleanupStaging(docs.sparkSession) as staging:
        members, sets = _deduplicate_sets(staging, docs, similarity)
        groups = sets.groups(sets.light)
        schema = "set_a string, set_b string, jaccard double"
        links = sets.join(groups, sets.candidates(groups), list_links, schema)
        return JaccardJoinResult(
            materialize_result(
                members.select(doc_id_from_key(), "n_shingles", "set_id")
            ),
            materialize_result(links),
        )


def jaccard_link_counts(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return one row per document: ``doc_id, n_shingles, n_links``, the number of other rows it matches.

    Exact duplicates count as matches. Counts are aggregated within each tile pair, so matches are never
    materialized as rows. All are still verified, so runtime is quadratic in the size of a near-duplicate cluster.
    """
    threshold = similarity.ratio

    def count_links(tile_pair: pa.Table) -> ColumnBatch:
        set_ids, pairs, _ = _verify_candidates(tile_pair, threshold)
        doc_counts = (
            tile_pair["copies"]
            .take(pc.index_in(set_ids, tile_pair["set_id"]))
            .to_numpy()
        )
        counts = np.bincount(
            pairs.ravel(), doc_counts[pairs[:, ::-1].ravel()], len(set_ids)
        ).astype(np.int64)
        return {"set_id": set_ids[counts > 0], "n_links": counts[counts > 0]}

    with ShuffleCleanupStaging(docs.sparkSession) as staging:
        members, sets = _deduplicate_sets(staging, docs, similarity)
        doc_counts = staging.write(
            members.dropna(subset="set_id")
            .groupBy("set_id")
            .agg(count("*").alias("copies"))
        )
        groups = sets.groups(sets.light)
        weighted_sets = replace(sets, shingles=sets.shingles.join(doc_counts, "set_id"))
        cross_set_counts = weighted_sets.join(
            groups, sets.candidates(groups), count_links, "set_id string, n_links long"
        )
        partial_counts = cross_set_counts.union(
            doc_counts.selectExpr("set_id", "copies - 1")
        )
        totals = staging.write(
            partial_counts.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
        )
        with_counts = salted_left_join(
            members.dropna(subset="set_id"), totals, ["set_id"]
        )
        singletons = members.where(isnull("set_id")).withColumn("n_links", lit(0))
        return materialize_result(
            with_counts.unionByName(singletons).select(
                doc_id_from_key(), "n_shingles", "n_links"
            )
        )
