"""Merkle manifest of a dataset: a root digest and an inclusion proof for every row.

Each shard, such as a language, has its own tree, and the shards' subroots form a top-level tree.
Each level is built by one aggregation that pivots a parent's children into one column per slot.
The parent's digest is the hash of all slots, and a child's siblings are the other slots. Proofs
propagate down from the root, so only one in `fanout` rows is ever shuffled with a proof.

Digests are SHA-256 in lower-case hex, and parents hash that hex text rather than the raw bytes.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from chandlery.functions import column_map, aliased_columns, quoted
from chandlery.operators.joins import lookup
from chandlery.operators.ranking import running_totals
from chandlery.operators.reshape import constant_rows, union_all
from chandlery.session import run_concurrently
from chandlery.sources.lake import Lake
from chandlery.sources.scratch import materialize
from chandlery.sources.tables import Table

_PROOF_TYPE = "array<struct<before: string, after: string>>"
_SHARDS_TABLE = Table("manifest_shards", versioned=True)
_LAYOUT_TABLE = Table("manifest_layout", versioned=True)


@dataclass(frozen=True)
class ManifestLayout:
    """The `fields` hashed into a leaf, the `shard` column, its sort `key`, and the tree fanout."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    shard: str = "lang"
    fanout: int = 8

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.key not in self.fields:
            raise ValueError(
                "the fanout must be at least 2, and the fields must include the key"
            )

    @property
    def leaf(self) -> str:
        """SQL for a row's digest. Fields are encoded as `<byte count>:<text>`, or `-` if null."""
        texts = (f"string({quoted(name)})" for name in self.fields)
        encoded_fields = (
            f"coalesce(octet_length({text}) || ':' || {text}, '-')" for text in texts
        )
        return f"sha2(concat({', '.join(encoded_fields)}), 256)"


@dataclass(frozen=True)
class Manifest:
    """The materialized `levels` of the shard trees, leaves first, and the proof for each shard.

    Each node has a `shard`, a `digest`, and a `position` among the `size` nodes at its level of
    that shard.
    """

    layout: ManifestLayout
    levels: Sequence[DataFrame]
    shards: DataFrame

    @classmethod
    def load(cls, lake: Lake) -> "Manifest":
        """Load the latest manifest from a lake, or the one at the version pinned by `as_of`."""
        lake = lake.as_of()
        metadata = lake.read(_LAYOUT_TABLE).first()
        levels = [
            lake.read(_level_table(height)) for height in range(metadata.n_levels)
        ]
        return cls(
            ManifestLayout(**json.loads(metadata.layout)),
            levels,
            lake.read(_SHARDS_TABLE),
        )

    def save(self, lake: Lake) -> "Manifest":
        """Publish the manifest as one lake version, to verify copies without the source data."""
        metadata = {
            "layout": json.dumps(asdict(self.layout)),
            "n_levels": len(self.levels),
        }
        tables = {
            _level_table(height): level for height, level in enumerate(self.levels)
        }
        tables |= {
            _SHARDS_TABLE: self.shards,
            _LAYOUT_TABLE: constant_rows(lake.spark, [metadata]),
        }
        with lake.draft() as draft:
            run_concurrently(
                lake.spark, *(partial(draft.write, *table) for table in tables.items())
            )
        return self.load(draft)

    def root(self) -> str | None:
        """Return the root digest of the dataset, or None if it is empty."""
        first = self.shards.select("root").first()
        return first and first.root

    def proofs(self) -> DataFrame:
        """Return the key, `leaf`, `subroot`, `root` and `proof` of every row.

        A proof lists the siblings `before` and `after` each node on the path from leaf to root.
        """
        return self._proven(self.levels[0])

    def proofs_of(self, keys: DataFrame) -> DataFrame:
        """Return the `proofs` for the given keys, joining only the nodes on their paths.

        Key matching is null-safe. Duplicate keys count once, and unknown keys produce no rows.
        """
        leaves = self.levels[0]
        fanout = self.layout.fanout
        requested_keys = materialize(
            keys.select(*aliased_columns(wanted=quoted(self.layout.key)))
        )
        join_condition = leaves["key"].eqNullSafe(requested_keys["wanted"])
        path_levels = [
            materialize(lookup(leaves, requested_keys, join_condition, "left_semi"))
        ]
        for height, nodes in enumerate(self.levels[1:], 1):
            ancestors = path_levels[0].selectExpr(
                "shard", f"position DIV {fanout**height} AS position"
            )
            path_levels.append(
                nodes.join(ancestors.distinct(), ["shard", "position"], "left_semi")
            )
        return replace(self, levels=path_levels).proofs()

    def changes_to(self, newer: "Manifest") -> DataFrame:
        """Return the keys `added`, `removed` or `altered` in `newer`, using only the manifests.

        `n_added` and `n_removed` count rows per key, so an extra duplicate is also a change. The
        trees are compared top-down, and identical subtrees are never shuffled. Inserting or
        removing a row changes all nodes after it, but only that row is reported.
        """
        if json.dumps(asdict(self.layout)) != json.dumps(asdict(newer.layout)):
            raise ValueError("manifests of different layouts cannot be compared")
        changed_nodes = None
        for height in reversed(range(max(len(self.levels), len(newer.levels)))):
            nodes = union_all(
                levels[height].selectExpr(
                    "*",
                    f"{side}L AS side",
                    f"position DIV {self.layout.fanout} AS parent",
                )
                for side, levels in ((-1, self.levels), (1, newer.levels))
                if height < len(levels)
            )
            if changed_nodes is not None:
                parents = changed_nodes.selectExpr(
                    "shard", "position AS parent", "side"
                )
                children = nodes.filter("size > 1").join(
                    parents, parents.columns, "left_semi"
                )
                nodes = children.unionByName(nodes.filter("size = 1"))
            grouped = nodes.groupBy("shard", "position" if height else "key", "digest")
            changed_nodes = materialize(
                grouped.agg(*aliased_columns(side="sum(side)")).filter("side <> 0")
            )
        counts = aliased_columns(
            n_added="sum(greatest(side, 0))", n_removed="sum(greatest(-side, 0))"
        )
        change = "if(n_removed = 0, 'added', if(n_added = 0, 'removed', 'altered')) AS change"
        key = f"key AS {quoted(self.layout.key)}"
        return (
            changed_nodes.groupBy("key")
            .agg(*counts)
            .selectExpr(key, change, "n_added", "n_removed")
        )

    def verify(self, df: DataFrame) -> DataFrame:
        """Return the `proofs` with a `folded_root` recomputed from `df` and a `verified` flag.

        Each entry's root is recomputed from its own leaf if any row still hashes to it, otherwise
        from the smallest unknown leaf with the same key. If neither exists, the row is missing:
        `verified` is false and `folded_root` is null. Use `unknown` to find rows with new keys.
        """
        leaves = self.levels[0]
        actual_leaves = materialize(_hash_leaves(df, self.layout))
        intact = actual_leaves.selectExpr("digest", "digest AS intact").distinct()
        unknown_leaves = lookup(
            actual_leaves, leaves.select("digest").distinct(), "digest", "left_anti"
        )
        altered = unknown_leaves.groupBy(*aliased_columns(altered_key="key")).agg(
            *aliased_columns(altered="min(digest)")
        )
        matched = lookup(leaves, intact, "digest")
        matched = lookup(
            matched, altered, matched["key"].eqNullSafe(altered["altered_key"])
        )
        matched = matched.selectExpr(
            *leaves.columns, "coalesce(intact, altered) AS shown"
        )
        return (
            self._proven(materialize(matched), "shown")
            .selectExpr(
                "* EXCEPT (shown)",
                f"{root_from_proof('shown', 'proof')} AS folded_root",
            )
            .selectExpr("*", "folded_root <=> root AS verified")
        )

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the key and `leaf` of each new or altered row that is not in the manifest."""
        known_digests = self.levels[0].select("digest").distinct()
        unknown_leaves = lookup(
            _hash_leaves(df, self.layout), known_digests, "digest", "left_anti"
        )
        return unknown_leaves.select("key", "digest").toDF(self.layout.key, "leaf")

    def _proven(self, leaves: DataFrame, *extra_columns: str) -> DataFrame:
        with_proofs = _propagate_proofs(
            [leaves, *self.levels[1:]], self.shards, self.layout.fanout
        )
        key = f"key AS {quoted(self.layout.key)}"
        return with_proofs.selectExpr(
            key, "digest AS leaf", "subroot", "root", "proof", *extra_columns
        )


def build_manifest(
    df: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Hash every row and build the Merkle trees over the digests.

    Leaves are sorted by key within a shard, and shards by their UTF-8 bytes. Each run of `fanout`
    consecutive nodes, including a shorter final run, gets a parent until one node remains; a single
    leaf is its own subroot. Null keys and the null shard sort first. Rows with the same key are
    sorted by leaf digest, and duplicate rows each get a leaf. Empty and null texts hash
    differently, very long texts are not truncated, and other columns are ignored. An empty table
    has no root and no proofs.
    """
    levels = _build_tree_levels(_hash_leaves(df, layout), layout.fanout)
    subroots = union_all(
        level.filter("size = 1").selectExpr("'' AS shard", "shard AS key", "digest")
        for level in levels
    )
    top_levels = _build_tree_levels(subroots, layout.fanout)
    root = top_levels[-1].selectExpr(
        "shard", "digest AS root", f"CAST(array() AS {_PROOF_TYPE}) AS proof"
    )
    shards = _propagate_proofs(top_levels, root, layout.fanout).selectExpr(
        "key AS shard", "digest AS subroot", "root", "proof"
    )
    return Manifest(layout, levels, materialize(shards))


def root_from_proof(leaf: str, proof: str) -> str:
    """Return SQL that recomputes the root from a leaf and its proof, without the manifest."""
    parent = "sha2(step.before || node || step.after, 256)"
    return f"aggregate({proof}, {leaf}, (node, step) -> {parent})"


def proof_digest(proof: str) -> str:
    """Return SQL that hashes a proof's siblings, ordered from leaf to root and left to right."""
    return f"sha2(concat_ws('', transform({proof}, step -> step.before || step.after)), 256)"


def _level_table(height: int) -> Table:
    return Table(f"manifest_level_{height}", versioned=True)


def _hash_leaves(df: DataFrame, layout: ManifestLayout) -> DataFrame:
    # The prefix distinguishes the empty-string shard from the null shard, and sorts null first.
    shard = f"coalesce('+' || CAST({quoted(layout.shard)} AS string COLLATE UTF8_BINARY), '')"
    return df.select(
        *aliased_columns(shard=shard, key=quoted(layout.key), digest=layout.leaf)
    )


def _build_tree_levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """Build the levels of each shard's tree. Internal nodes store child digests in `slot_<n>`."""
    # The unique tiebreaker lets a large group of identical rows be numbered across many tasks.
    with_serial = leaves.selectExpr("*", "monotonically_increasing_id() AS serial")
    numbered = running_totals(
        with_serial, ["key", "digest", "serial"], ["shard"], place="1"
    ).selectExpr("shard", "place - 1 AS position", "place_all AS size", "digest", "key")
    levels = [materialize(numbered)]
    max_shard_size = levels[0].selectExpr("max(size)").first()[0] or 0
    slot = f"position % {fanout}"
    slots = {f"slot_{n}": f"max(if({slot} = {n}, digest, NULL))" for n in range(fanout)}
    parent_columns = aliased_columns(
        parent=f"position DIV {fanout}", parents=f"(size + {fanout - 1}) DIV {fanout}"
    )
    while fanout ** (len(levels) - 1) < max_shard_size:
        pivoted = (
            levels[-1]
            .filter("size > 1")
            .groupBy("shard", *parent_columns)
            .agg(*aliased_columns(**slots))
        )
        digest = f"sha2(concat_ws('', {', '.join(slots)}), 256) AS digest"
        nodes = pivoted.selectExpr(
            "shard", "parent AS position", "parents AS size", digest, *slots
        )
        levels.append(materialize(nodes))
    return levels


def _propagate_proofs(
    levels: Sequence[DataFrame], roots: DataFrame, fanout: int
) -> DataFrame:
    """Return the lowest level with each node's `proof` and its shard's other `roots` columns."""
    slots = [f"slot_{n}" for n in range(fanout)]
    inherited_columns = [name for name in roots.columns if name != "shard"]

    def siblings_sql(operator: str) -> str:
        sibling_exprs = (
            f"if({n} {operator} position % {fanout}, run.slot_{n}, NULL)"
            for n in range(fanout)
        )
        return f"concat_ws('', {', '.join(sibling_exprs)})"

    proof_step = f"struct({siblings_sql('<')} AS before, {siblings_sql('>')} AS after)"
    with_proofs = levels[-1].join(roots, "shard")
    for nodes in reversed(levels[:-1]):
        parents = with_proofs.selectExpr(
            "shard",
            "position AS parent",
            f"struct({', '.join(slots)}) AS run",
            *inherited_columns,
        )
        children = (
            nodes.filter("size > 1")
            .selectExpr("*", f"position DIV {fanout} AS parent")
            # Force a sort-merge join: proofs compress so well that Spark underestimates their size.
            .join(parents.hint("merge"), ["shard", "parent"])
            .withColumns(column_map(proof=f"array_prepend(proof, {proof_step})"))
            .drop("parent", "run")
        )
        with_proofs = children.unionByName(
            nodes.filter("size = 1").join(roots, "shard")
        )
    return with_proofs
