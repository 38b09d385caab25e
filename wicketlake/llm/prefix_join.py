"""The grouped prefix join of Bouros, Ge and Mamoulis (2012), over sets of ranked shingles.

With shingles ordered from rare to frequent, two similar sets must share a shingle in their
prefixes. Sets with the same size and prefix form a group. Pairs of groups are filtered by prefix,
size and position, and by the parity bitmaps of Sandes, Teodoro and Melo (2020). Only the members of
the remaining candidate pairs are compared.

When finding connected components, pairs that are already connected can be skipped. Each set is
first compared with one leader, which connects a large near-duplicate cluster in linear time. Groups
are then split into cells by component, and only cells from different components are paired.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    flatten,
    least,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wicketlake.llm.salting import assign_shards, add_salt, salted_join, collect_salts
from wicketlake.llm.shingles import HASH_BITS, set_size
from wicketlake.operators.components import connected_components
from wicketlake.operators.lookup import left_join_lookup

MaterializeFn = Callable[[DataFrame], DataFrame]
"""Materializes a DataFrame to shared storage and reads it back."""

# Leader matching repeats while unresolved pairs per prefix entry exceed this count and the last
# round left at most this fraction of them unresolved. All remaining pairs are then compared.
_SMALL_PAIR_COUNT = 16
_PROGRESS_THRESHOLD = 0.75

_PAIRS_PER_SHARD = 256

# Each shingle flips one bit of its set's bitmap, so sets differ at least as much as their bitmaps.
# For each 64-bit word, a cell stores the bitwise AND ("all") and OR ("any") over its members.
_BITMAP_WORDS = range(4)
_BITMAP_COLUMNS = tuple(
    f"{agg}{word}" for word in _BITMAP_WORDS for agg in ("all", "any")
)
_CELL_SUMMARY_COLUMNS = ("cell", "size", "rest", "n_shared", *_BITMAP_COLUMNS)


@dataclass(frozen=True)
class _Cells:
    members: DataFrame
    """Maps each ``node`` to its ``cell``, identified by the cell's most central member."""
    entries: DataFrame
    """One row per cell and prefix ``shingle``; ``rest`` is the suffix length from that shingle."""


class PrefixJoin:
    """Self-join that matches sets with a Jaccard similarity of at least ``min_percent``."""

    def __init__(
        self,
        shared_shingles: DataFrame,
        min_percent: int,
        materialize_fn: MaterializeFn,
    ):
        """``shared_shingles`` has ``set_id`` and ranked ``shingles``, excluding unshared ones."""
        self._percent = min_percent
        self._store = materialize_fn
        self.sets = materialize_fn(self._linkable(shared_shingles))
        """The sets that may have a match, each with a numeric ``node`` id."""

    def links(self) -> DataFrame:
        """Return all matching pairs as ``node``, ``other``, ``intersection`` and ``union``."""
        groups = self._cells(self.sets.withColumn("component", lit(0)))
        salts = groups.entries.groupBy("shingle").agg(collect_salts())
        probes = left_join_lookup(groups.entries.drop("salt"), salts, ["shingle"])
        cell_pairs = self._filtered(groups.entries, probes).filter("cell <= other.cell")
        node_pairs = _expand_cell_pairs(cell_pairs, groups).filter(
            "cell < other_cell OR node < other"
        )
        return self._verified(node_pairs)

    def components(self) -> DataFrame:
        """Map each matched non-root ``node`` to ``root``, the smallest node in its component."""
        groups = self._cells(self.sets.withColumn("component", lit(0)))
        roots = self._connected(
            self._with_leaders(groups, groups.entries, col("centrality"))
        )
        prev_unresolved = inf
        for attempt in count():
            assigned = self.sets.join(roots, "node", "left")
            cells = self._cells(
                assigned.withColumn("component", coalesce("root", "node"))
            )
            entries = add_salt(
                self._store(_cross_component_entries(cells.entries)), "cell"
            )
            pairs_per_entry = (
                col("outside").cast("double") * col("weight") * col("holders")
            )
            n_unresolved, n_entries = entries.agg(
                F.sum(pairs_per_entry), F.sum("weight")
            ).first()
            if n_unresolved is None:
                return roots
            if (
                n_unresolved <= _SMALL_PAIR_COUNT * n_entries
                or n_unresolved > _PROGRESS_THRESHOLD * prev_unresolved
            ):
                return self._connected(self._open_pairs(cells, entries), roots)
            hash_priority = when(col("outside"), xxhash64("cell", lit(attempt)))
            roots = self._connected(
                self._with_leaders(cells, entries, hash_priority), roots
            )
            prev_unresolved = n_unresolved

    def _linkable(self, shared_shingles: DataFrame) -> DataFrame:
        """Build candidate sets. Unshared shingles rank first, so omitting them shortens the prefix."""
        min_overlap = expr(f"(size * {self._percent} + 99) div 100")
        prefix_length = (F.size("shingles") - min_overlap + 1).cast("int")
        freq_class_sum = expr(
            f"aggregate(shingles, 0L, (total, one) -> total + (one >> {HASH_BITS}))"
        )
        return (
            shared_shingles.repartition("set_id")
            .groupBy("set_id")
            .agg(flatten(collect_list("shingles")).alias("shingles"))
            .withColumn("size", set_size())
            .filter(prefix_length > 0)
            .withColumn("shingles", sort_array("shingles"))
            .withColumn("prefix", F.slice("shingles", 1, prefix_length))
            .withColumns(
                {
                    "group": md5(struct("size", "prefix").cast("string")),
                    "n_shared": F.size("shingles"),
                    "centrality": freq_class_sum / col("size"),
                    "node": monotonically_increasing_id(),
                    **{f"bits{word}": _bitmap_word(word) for word in _BITMAP_WORDS},
                }
            )
        )

    def _cells(self, sets: DataFrame) -> _Cells:
        sets = add_salt(sets.withColumn("place", struct("group", "component")), "node")
        common_cols = ("component", "size", "n_shared", "prefix")
        cells = self._store(
            sets.groupBy("place").agg(
                F.max(struct("centrality", col("node").alias("cell"))).alias("head"),
                F.count("*").alias("weight"),
                collect_salts(),
                *(bit_and(f"bits{word}").alias(f"all{word}") for word in _BITMAP_WORDS),
                *(bit_or(f"bits{word}").alias(f"any{word}") for word in _BITMAP_WORDS),
                *(first(name).alias(name) for name in common_cols),
            )
        )
        entries = cells.select(
            "*", posexplode("prefix").alias("position", "shingle")
        ).select(
            "shingle",
            "head.*",
            "component",
            "size",
            "weight",
            "n_shared",
            *_BITMAP_COLUMNS,
            (col("n_shared") - col("position")).alias("rest"),
        )
        members = salted_join(
            sets, cells.select("place", "salts", "head.cell"), "place"
        )
        return _Cells(members.select("node", "cell"), add_salt(entries, "cell"))

    def _is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (100 + self._percent) * overlap.cast("long") >= self._percent * (
            size + other_size
        )

    def _filtered(self, entries: DataFrame, probes: DataFrame) -> DataFrame:
        """Join entries to probes (as ``other``) on shingle and prune by overlap upper bound."""
        other = struct(
            *(name for name in probes.columns if name not in ("shingle", "salts"))
        )
        probes = probes.select("shingle", "salts", other.alias("other"))
        pairs = salted_join(entries, probes, "shingle")
        differing_bits = sum(
            expr(
                f"bit_count(all{word} & ~other.any{word} | other.all{word} & ~any{word})"
            )
            for word in _BITMAP_WORDS
        )
        bitmap_bound = shiftright(
            col("n_shared") + col("other.n_shared") - differing_bits, 1
        )
        max_overlap = least("rest", "other.rest", bitmap_bound)
        return pairs.filter(
            self._is_enough(max_overlap, col("size"), col("other.size"))
        )

    def _with_leaders(
        self, cells: _Cells, entries: DataFrame, priority: Column
    ) -> DataFrame:
        """Pair each set with the highest-priority eligible leader among its prefix shingles."""
        leader = F.max(struct(priority.alias("priority"), *_CELL_SUMMARY_COLUMNS))
        leaders = entries.groupBy("shingle").agg(
            leader.alias("leader"), collect_salts()
        )
        cell_leaders = (
            self._filtered(entries, leaders.select("shingle", "salts", "leader.*"))
            .groupBy("cell")
            .agg(max_by("other.cell", "other.priority").alias("other"))
        )
        return left_join_lookup(cells.members, cell_leaders, ["cell"]).filter(
            "node != other"
        )

    def _open_pairs(self, cells: _Cells, entries: DataFrame) -> DataFrame:
        """Return candidate pairs that span different components.

        Each such pair has a cell outside the shingle's largest component, so only those cells are
        needed as probes.
        """
        probes = entries.filter("outside").select(
            "shingle",
            col("all_salts").alias("salts"),
            "component",
            *_CELL_SUMMARY_COLUMNS,
        )
        cell_pairs = self._filtered(entries, probes).filter(
            "component != other.component"
        )
        return _expand_cell_pairs(cell_pairs, cells)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs whose exact Jaccard similarity meets the threshold.

        One leader may be the ``other`` of most pairs, so it is replicated per shard to avoid skew.
        """
        pairs = self._store(pairs.select("node", "other"))
        pairs = assign_shards(pairs, "other", "node", _PAIRS_PER_SHARD)
        sets = self.sets.select("node", "size", "shingles")
        other_sets = sets.toDF("other", "other_size", "other_shingles")
        replicated_sets = (
            pairs.select("other", "share").distinct().join(other_sets, "other")
        )
        overlaps = (
            pairs.join(sets, "node")
            .join(replicated_sets, ["other", "share"])
            .withColumn(
                "intersection", F.size(array_intersect("shingles", "other_shingles"))
            )
        )
        return overlaps.filter(
            self._is_enough(col("intersection"), col("size"), col("other_size"))
        ).selectExpr(
            "node", "other", "intersection", "size + other_size - intersection AS union"
        )

    def _connected(self, pairs: DataFrame, roots: DataFrame | None = None) -> DataFrame:
        edges = self._store(self._verified(pairs).select("node", "other"))
        if roots is None:
            return connected_components(edges)
        return roots if edges.isEmpty() else connected_components(edges.union(roots))


def _bitmap_word(word: int) -> Column:
    flip_expr = f"if((one >> 6) % {len(_BITMAP_WORDS)} = {word}, bits ^ (1L << int(one & 63)), bits)"
    return expr(f"aggregate(shingles, 0L, (bits, one) -> {flip_expr})")


def _cross_component_entries(entries: DataFrame) -> DataFrame:
    """Return entries whose shingle spans components, flagging those ``outside`` the largest."""
    total_weight = F.sum("weight").alias("share")
    component_weights = entries.groupBy("shingle", "component").agg(
        total_weight, collect_salts()
    )
    shingle_stats = component_weights.groupBy("shingle").agg(
        F.max(struct("share", "component"))["component"].alias("largest"),
        F.sum("share").alias("holders"),
        bit_or("salts").alias("salts"),
        F.count("*").alias("components"),
    )
    cross_component = shingle_stats.filter("components > 1").withColumn(
        "all_salts", col("salts")
    )
    is_outside = col("component") != col("largest")
    return salted_join(entries, cross_component, "shingle").withColumn(
        "outside", is_outside
    )


def _expand_cell_pairs(cell_pairs: DataFrame, cells: _Cells) -> DataFrame:
    """Deduplicate cell pairs and expand them into all (``node``, ``other``) member pairs."""
    distinct_pairs = cell_pairs.select(
        "cell", col("other.cell").alias("other_cell")
    ).distinct()
    other_members = cells.members.toDF("other", "other_cell")
    return distinct_pairs.join(other_members, "other_cell").join(cells.members, "cell")
