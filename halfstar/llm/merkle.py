"""A Merkle tree manifest for a corpus, with a single root hash and an inclusion proof for each document.

Each language's documents, sorted by id, form the leaves of a tree in which every `FAN_OUT` consecutive nodes are hashed
into a parent. The per-language subroots, sorted by language in byte order with null first, are combined into the root
in the same way. A parent's digest is the SHA-256 of its children's concatenated digests in lowercase hex.

Proofs are built with pointer jumping (Wyllie, 1979). Each node points to an ancestor and stores the sibling digests
along that path. A self-join appends the ancestor's path and doubles the distance, so a tree of height h takes about
log2(h) joins. Leaves make up seven eighths of all nodes and are never ancestors, so they are joined only once, at the
end, when they also get their own siblings from their parent. Proof data is never shuffled with a leaf, and texts are
hashed before any shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    transform,
    unhex,
)

from halfstar.llm.corpus import join_measured
from halfstar.operators.joins import lookup, union_all
from halfstar.operators.ranking import add_row_numbers
from halfstar.sources.bundles import read_bundle, write_bundle
from halfstar.sources.scratch import materialize, materialize_with_metrics

FAN_OUT = 8
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_LEVELS = 128  # Node id = position * _LEVELS + level
_NODE = (
    "node",
    "doc_id",
    "digest",
    "subroot",
    "below",
)  # "below" holds the concatenated child digests


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` of a corpus, its ``leaves``, and the ``paths`` from all internal nodes to the root.

    Every row becomes a leaf, including duplicates and rows with nulls. Ties on id are broken by leaf hash, and nulls
    sort first. Texts are hashed in full regardless of length, and empty and null texts hash differently. Columns not in
    `LEAF_FIELDS` are ignored. For an empty corpus, the root is None and there are no proofs.
    """

    root: str | None
    leaves: DataFrame
    paths: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, fan_out: int = FAN_OUT) -> "Manifest":
        """Hash ``docs``, build the trees, and compute the path from every internal node to the root."""
        if fan_out < 2:
            raise ValueError(
                f"A node needs room for at least two children, not {fan_out}"
            )
        leaves, max_width, n_languages = _index_leaves(docs)
        lower_levels, subroots = _build_tree_levels(leaves, max_width, fan_out, level=0)
        subroots = add_row_numbers(subroots.drop("place"), ["tree"]).withColumns(
            {
                "tree": lit(0),
                "width": lit(n_languages),
                "place": col("place") - 1,
                "subroot": col("digest"),
            }
        )
        upper_levels, root_df = _build_tree_levels(
            subroots, n_languages, fan_out, level=len(lower_levels)
        )
        empty_path = array().cast("array<struct<before: binary, after: binary>>")
        root_df = root_df.selectExpr(
            *_NODE, "node AS ancestor", "0 AS slot"
        ).withColumn("path", empty_path)
        root_node, root_hash = root_df.select(
            "node", _to_hex(col("digest"))
        ).first() or (0, None)

        nodes = union_all([*lower_levels, *upper_levels, root_df])
        is_leaf = col("node") % _LEVELS == 0
        internal_nodes = nodes.filter(~is_leaf).select(
            "node", "subroot", "below", "ancestor", "path"
        )
        leaves = nodes.filter(is_leaf).select(
            "node", "doc_id", "digest", "subroot", "ancestor", "slot"
        )
        return cls(
            root_hash,
            leaves,
            _extend_paths_to_root(
                internal_nodes, root_node, len(lower_levels) + len(upper_levels) - 1
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load the latest manifest saved at ``path``. Trust it only if its ``root`` matches the published root."""
        metadata, tables = read_bundle(spark, path)
        return cls(**metadata, **tables)

    def save(self, path: str) -> None:
        """Write the manifest to ``path``. It contains digests and ids, but no text."""
        write_bundle(
            self.leaves.sparkSession,
            path,
            {"root": self.root},
            {"leaves": self.leaves, "paths": self.paths},
        )

    def proofs(self) -> DataFrame:
        """Return each document's ``doc_id``, 1-based ``position``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof has one step per level, starting at the leaf. Each step holds the concatenated sibling digests
        ``before`` and ``after`` the current node.
        """
        return self._proofs_of(self.leaves)

    def verify(self, docs: DataFrame, on: str = "doc_id") -> DataFrame:
        """Return `proofs` with the root recomputed from ``docs`` (``folded_root``) and a ``verified`` flag.

        The join key ``on`` is ``doc_id`` or, if ids are not unique, a ``leaf`` column holding each row's original
        `leaf_hash`. A proof fails if any matching row has changed. If no row matches, ``folded_root`` is null.
        """
        join_key, key_expr = ("digest", unhex(on)) if on == "leaf" else (on, col(on))
        actual_hashes = docs.select(
            key_expr.alias(join_key), unhex(leaf_hash()).alias("shown")
        ).groupBy(join_key)
        actual_hashes = actual_hashes.agg(
            F.min("shown").alias("lowest"), F.max("shown").alias("highest")
        )
        leaves = join_measured(self.leaves, actual_hashes, join_key, extra_bytes=3 * 40)
        proofs = self._proofs_of(
            leaves.withColumn("shown", expr("IF(lowest = digest, highest, lowest)")),
            "shown",
        )
        recomputed = proofs.withColumn(
            "folded_root", compute_root_from_proof(_to_hex(col("shown")), col("proof"))
        )
        return recomputed.withColumn("verified", expr("folded_root <=> root")).drop(
            "shown"
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` and ``leaf`` that occurs ``n_extra`` more times in ``docs`` than in the manifest.

        Proofs only confirm that listed rows are unchanged. This detects added, duplicated or modified rows.
        """
        actual_leaves = docs.select(
            col("doc_id").cast("long"), unhex(leaf_hash()), lit(1)
        )
        count_deltas = self.leaves.selectExpr("doc_id", "digest", "-1 AS n").union(
            actual_leaves
        )
        extra_leaves = (
            count_deltas.groupBy("doc_id", "digest")
            .agg(F.sum("n").alias("n_extra"))
            .filter("n_extra > 0")
        )
        return extra_leaves.select(
            "doc_id", _to_hex(col("digest")).alias("leaf"), "n_extra"
        )

    def _proofs_of(self, leaves: DataFrame, *extra_columns: str) -> DataFrame:
        def hex_encode_step(step: Column) -> Column:
            return struct(
                *(_to_hex(step[side]).alias(side) for side in ("before", "after"))
            )

        root = lit(self.root).cast("string")
        joined = lookup(
            leaves, _as_ancestors(self.paths, "below"), "ancestor", census=self.leaves
        )
        first_step = expr(
            f"IF(below IS NULL, array(), array({_siblings_sql('below')}))"
        )
        return _advance_pointers(joined.withColumn("path", first_step)).select(
            "doc_id",
            expr(f"node DIV {_LEVELS} AS position"),
            _to_hex(col("digest")).alias("leaf"),
            coalesce(_to_hex(col("subroot")), root).alias("subroot"),
            root.alias("root"),
            transform("path", hex_encode_step).alias("proof"),
            *extra_columns,
        )


def leaf_hash() -> Column:
    """Return the SHA-256 of a row's `LEAF_FIELDS`, each encoded as ``byte_length:value``, or ``-`` if null."""
    values = (col(name).cast("string") for name in LEAF_FIELDS)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a ``leaf`` hash and its inclusion ``proof``."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step["before"], digest, step["after"]), 256),
    )


def _index_leaves(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the indexed leaves for `_build_tree_levels`, the maximum tree width, and the number of trees.

    A single range-partitioned sort numbers all leaves, so a large language does not cause skew. Each tree is
    identified by the position of its first leaf.
    """
    hashed = docs.select(
        col("lang").cast("string"), col("doc_id").cast("long"), unhex(leaf_hash())
    )
    numbered = add_row_numbers(
        hashed.toDF("lang", "doc_id", "digest").transform(materialize),
        ["lang", "doc_id", "digest"],
    )
    trees = numbered.groupBy("lang").agg(
        F.min("place").alias("tree"), count("*").alias("width")
    )
    trees, metrics = materialize_with_metrics(
        trees, largest=F.max("width"), n=count("*")
    )
    leaves = lookup(numbered, trees, "lang", how="inner").selectExpr(
        "tree",
        "width",
        "place - tree AS place",
        f"place * {_LEVELS} AS node",
        "doc_id",
        "digest",
    )
    leaves = leaves.withColumns(
        dict.fromkeys(["subroot", "below"], lit(None).cast("binary"))
    )
    return leaves, metrics["largest"] or 0, metrics["n"]


def _build_tree_levels(
    nodes: DataFrame, largest: int, fan_out: int, level: int
) -> tuple[list[DataFrame], DataFrame]:
    """Hash groups of consecutive ``nodes`` into parents until each tree is reduced to its root.

    Each input node has a ``tree`` id, its position in that tree (``place``) and the tree's ``width``.
    Returns each level's nodes with their parent as ``ancestor`` and their siblings as ``path``, and the tree roots.
    """
    levels, roots = [], []
    while largest > 1:
        largest, level = -(-largest // fan_out), level + 1
        roots.append(nodes.filter("width = 1"))
        children = array_sort(collect_list(struct("place", *_NODE)))
        sibling_groups = nodes.filter("width > 1").groupBy(
            "tree", "width", expr(f"place DIV {fan_out} AS run")
        )
        sibling_groups = materialize(
            sibling_groups.agg(children.alias("children"))
        ).selectExpr(
            "*",
            f"(tree + run) * {_LEVELS} + {level} AS ancestor",
            "aggregate(children, X'', (joined, child) -> concat(joined, child.digest)) AS joined",
        )
        levels.append(_explode_children(sibling_groups))
        nodes = sibling_groups.selectExpr(
            "tree",
            f"(width + {fan_out - 1}) DIV {fan_out} AS width",
            "run AS place",
            "ancestor AS node",
            "bigint(NULL) AS doc_id",
            "unhex(sha2(lower(hex(joined)), 256)) AS digest",
            "binary(NULL) AS subroot",
            "joined AS below",
        )
    return levels, union_all([*roots, nodes])


def _explode_children(sibling_groups: DataFrame) -> DataFrame:
    children = sibling_groups.selectExpr(
        "ancestor", "joined", "posexplode(children) AS (slot, child)"
    )
    return children.selectExpr(
        "child.*", "ancestor", "slot", f"array({_siblings_sql('joined')}) AS path"
    ).drop("place")


def _siblings_sql(digests: str) -> str:
    """Return SQL for one proof step: the parts of the concatenated ``digests`` before and after index ``slot``."""
    return f"struct(substring({digests}, 1, 32 * slot) AS before, substring({digests}, 32 * slot + 33) AS after)"


def _extend_paths_to_root(
    nodes: DataFrame, root_node: int, max_depth: int
) -> DataFrame:
    """Extend the paths of internal ``nodes`` to the root, at most ``max_depth`` steps away, by pointer jumping.

    Only nodes more than the current distance above the leaves can be pointer targets. As more nodes share an ancestor,
    the ancestor side of the join shrinks, so it is broadcast before key skew becomes a problem. Nodes that already
    point to the root skip the join.
    """
    distance = 1
    reached_root = col("ancestor") == root_node
    segment_bytes = expr(
        "aggregate(onward_path, 32, (n, step) -> n + 32 + length(step.before) + length(step.after))"
    )
    while distance < max_depth:
        ancestors = _as_ancestors(nodes.filter(col("node") % _LEVELS > distance))
        advanced_nodes = _advance_pointers(
            join_measured(
                nodes.filter(~reached_root),
                ancestors,
                "ancestor",
                extra_bytes=segment_bytes,
            )
        )
        nodes = materialize(advanced_nodes.unionByName(nodes.filter(reached_root)))
        distance = 2 * distance
    return nodes


def _as_ancestors(nodes: DataFrame, *extra_columns: str) -> DataFrame:
    next_hop_columns = (
        "ancestor AS onward",
        "path AS onward_path",
        "subroot AS onward_subroot",
    )
    return nodes.selectExpr("node AS ancestor", *next_hop_columns, *extra_columns)


def _advance_pointers(joined: DataFrame) -> DataFrame:
    """Point each node joined with `_as_ancestors` at its ancestor's target, and append the ancestor's path."""
    updates = {
        "ancestor": col("onward"),
        "path": concat("path", coalesce("onward_path", array())),
        "subroot": coalesce("subroot", "onward_subroot"),
    }
    return joined.withColumns(updates).drop("onward", "onward_path", "onward_subroot")


def _to_hex(digests: Column) -> Column:
    return lower(F.hex(digests))
