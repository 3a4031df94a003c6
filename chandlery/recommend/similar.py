"""Exact nearest-neighbour search over customers by the Jaccard similarity of their baskets.

A self-join on product would be quadratic in the buyers of a best-seller. Instead, candidate
pairs are generated with the cheapest strategy for each case:

* Pairs that share a rare product are joined on it, if it is among the rarest few of both baskets
  (prefix filtering: Xiao, Wang, Lin and Yu, WWW 2008).
* Pairs that share only popular products are joined on the exact subset they share. Among the
  customers with a subset, the smallest baskets are the best matches, so only those are candidates.
* A basket with too many popular products to enumerate their subsets is joined on a signature: the
  first few products that the pair shares. Hot signatures are extended by one product at a time
  while that saves comparisons, so join groups stay small as the number of customers grows.
* A basket too large for an array is joined on single products, and its overlap counted by a join.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions import column_map, aliased_columns
from chandlery.functions.measures import meets_min_share
from chandlery.operators.joins import lookup
from chandlery.operators.ranking import running_totals, top_k
from chandlery.operators.reshape import repartition_for_explode, union_all
from chandlery.sources.scratch import materialize

_NEIGHBOUR_ALIASES = {
    "customer_id": "neighbour_id",
    "size": "other_size",
    "items": "other_items",
    "place": "other_place",
    "bits": "other_bits",
}
_CANDIDATE_PAIR_COLUMNS = (
    "customer_id",
    "size",
    "items",
    "neighbour_id",
    "other_size",
    "other_items",
)
# Generating and shuffling one more signature costs about as much as this many comparisons.
_SIGNATURE_COST = 16


@dataclass(frozen=True)
class NeighbourSearch:
    """Neighbour search parameters. The last three fields affect performance only, not results."""

    length: int = 5
    min_similarity: float = 0.5
    min_products: int = 3
    rare_buyers: int = 256
    listed_products: int = 8
    array_products: int = 1024

    def run(self, purchases: DataFrame) -> DataFrame:
        """Return each customer's top neighbours with `rank`, `common_products` and `similarity`."""
        basket_sizes = purchases.groupBy("customer_id").agg(
            *aliased_columns(size="int(count(*))")
        )
        basket_sizes = materialize(basket_sizes.filter(f"size >= {self.min_products}"))
        buyer_counts = purchases.groupBy("product_id").agg(
            *aliased_columns(buyers="count(*)")
        )
        basket_items = lookup(
            lookup(purchases, basket_sizes, "customer_id", "inner"),
            buyer_counts,
            "product_id",
        )

        baskets = materialize(
            self._baskets(basket_items.filter(f"size <= {self.array_products}"))
        )
        candidates = self._on_products(baskets).union(self._on_sets(baskets))
        overlaps = candidates.selectExpr(
            "*", "size(array_intersect(items, other_items)) AS common"
        )
        if not basket_sizes.filter(f"size > {self.array_products}").isEmpty():
            overlaps = union_all([overlaps, self._by_joins(basket_items)])

        neighbours = (
            overlaps.filter(
                f"customer_id <> neighbour_id AND {self._suffice('common')}"
            )
            .selectExpr(
                "customer_id",
                "neighbour_id",
                "common AS common_products",
                "common / (size + other_size - common) AS similarity",
            )
            .distinct()
        )
        order_by = [F.desc("similarity"), "neighbour_id"]
        return top_k(neighbours, self.length, order_by, by=["customer_id"]).select(
            "customer_id", "neighbour_id", "rank", "common_products", "similarity"
        )

    def _suffice(self, overlap_expr: str) -> str:
        """Build a SQL predicate: a pair with this overlap meets the similarity threshold."""
        threshold = Fraction(str(self.min_similarity))
        return meets_min_share(
            overlap_expr, "size + other_size", threshold / (1 + threshold)
        )

    def _could_suffice(self, overlap_expr: str) -> str:
        """Build a SQL predicate: this overlap could meet the threshold with some other basket."""
        return meets_min_share(overlap_expr, "size", self.min_similarity)

    def _baskets(self, basket_items: DataFrame) -> DataFrame:
        """Collect each basket into an `items` array, rarest first; the last `n_popular` are popular.

        Each product is also hashed into the 64-bit bitmap `bits`. Two baskets differ in at least
        as many products as bits, which prunes most pairs before their arrays are compared.
        """
        aggregations = aliased_columns(
            items="sort_array(collect_list((buyers, product_id))).product_id",
            n_popular=f"int(count_if(buyers > {self.rare_buyers}))",
            bits="bit_or(shiftleft(1L, pmod(hash(product_id), 64)))",
        )
        return (
            basket_items.repartition("customer_id")
            .groupBy("customer_id", "size")
            .agg(*aggregations)
        )

    def _on_products(self, baskets: DataFrame) -> DataFrame:
        # Among identical baskets, only the lowest few customer IDs can rank in anyone's top k.
        eligible = top_k(baskets, self.length + 1, ["customer_id"], by=["items"])
        eligible = eligible.selectExpr("customer_id", "true AS offered")
        flagged_baskets = baskets.join(eligible, "customer_id", "left")
        signatures = self._lengthened(
            repartition_for_explode(flagged_baskets, "customer_id").selectExpr(
                "*",
                f"n_popular > {self.listed_products} AS unlisted",
                "-1 AS place",
                "0L AS signature",
            ),
            shared=0,
        )
        signatures = materialize(signatures)
        is_rare = "place < size - n_popular"
        rare_signatures = signatures.filter(is_rare).withColumns(
            column_map(unlisted="true")
        )
        signatures = union_all(
            [rare_signatures, *self._uncrowded(signatures.filter(f"NOT {is_rare}"))]
        )

        # `_on_sets` covers pairs whose subsets are both enumerated, so every basket probes the
        # `unlisted` baskets, and only `unlisted` baskets probe the rest.
        columns = ("signature", "customer_id", "size", "items", "place", "bits")
        eligible_signatures = signatures.filter("offered").select(*columns, "unlisted")
        probe_key_expr = (
            "explode(if(unlisted, array(true, false), array(true))) AS unlisted"
        )
        max_overlap_expr = (
            "least(shared + size - place, shared + other_size - other_place,"
            " (size + other_size - bit_count(bits ^ other_bits)) DIV 2)"
        )
        candidates = lookup(
            signatures.selectExpr(*columns, "shared", probe_key_expr),
            eligible_signatures.withColumnsRenamed(_NEIGHBOUR_ALIASES),
            ["signature", "unlisted"],
            "inner",
        )
        candidate_filter = (
            f"customer_id <> neighbour_id AND {self._suffice(max_overlap_expr)}"
        )
        return candidates.filter(candidate_filter).select(*_CANDIDATE_PAIR_COLUMNS)

    def _lengthened(self, signatures: DataFrame, shared: int) -> DataFrame:
        """Extend signatures of length `shared` with each product that could be the next match."""
        return (
            signatures.selectExpr(
                "* EXCEPT (place)",
                "place AS earlier",
                "posexplode(items) AS (place, product_id)",
            )
            .filter(
                f"place > earlier AND {self._could_suffice(f'{shared} + size - place')}"
            )
            .withColumns(column_map(parent="signature", shared=str(shared)))
            .withColumns(column_map(signature="xxhash64(parent, product_id)"))
            .drop("earlier", "product_id")
        )

    def _uncrowded(self, signatures: DataFrame) -> list[DataFrame]:
        """Reduce skew by extending hot signatures for as long as that lowers the estimated cost."""
        comparisons_expr = "count_if(unlisted) * double(count(offered))"
        finalized = []
        # An `unlisted` basket shares at least this many products with each of its neighbours.
        max_length = math.ceil(
            Fraction(str(self.min_similarity)) * (self.listed_products + 1)
        )
        for shared in range(1, max_length):
            hot_keys = signatures.groupBy("signature").agg(
                *aliased_columns(work=comparisons_expr, n="count(*)")
            )
            hot_keys = materialize(hot_keys.filter(f"work > {2 * _SIGNATURE_COST} * n"))
            if hot_keys.isEmpty():
                break
            hot_signatures = repartition_for_explode(
                lookup(signatures, hot_keys, "signature", "left_semi"), "customer_id"
            )
            extended = materialize(self._lengthened(hot_signatures, shared))
            keys_to_extend = materialize(
                extended.groupBy("parent", "signature")
                .agg(
                    *aliased_columns(
                        work=f"{comparisons_expr} + {_SIGNATURE_COST} * count(*)"
                    )
                )
                .groupBy(*aliased_columns(signature="parent"))
                .agg(*aliased_columns(work_then="sum(work)"))
                .join(hot_keys, "signature")
                .filter("work_then < work")
                .select("signature")
            )
            finalized.append(
                lookup(signatures, keys_to_extend, "signature", "left_anti")
            )
            signatures = lookup(
                extended, keys_to_extend.toDF("parent"), "parent", "left_semi"
            )
        return [*finalized, signatures]

    def _on_sets(self, baskets: DataFrame) -> DataFrame:
        popular_items_expr = "slice(items, -n_popular, n_popular)"
        subsets = (
            baskets.filter(f"n_popular BETWEEN 1 AND {self.listed_products}")
            .filter(self._could_suffice("n_popular"))
            .selectExpr(
                "*", "explode(sequence(1, shiftleft(1, n_popular) - 1)) AS choice"
            )
            .filter(self._could_suffice("bit_count(choice)"))
            .selectExpr(
                "customer_id",
                "size",
                "items",
                f"filter({popular_items_expr}, (item, place) -> getbit(choice, place) = 1) AS shared",
            )
        )
        smallest_baskets = top_k(
            subsets, self.length + 1, ["size", "customer_id"], by=["shared"]
        )
        candidates = lookup(
            subsets,
            smallest_baskets.withColumnsRenamed(_NEIGHBOUR_ALIASES),
            "shared",
            "inner",
        )
        return candidates.select(*_CANDIDATE_PAIR_COLUMNS)

    def _by_joins(self, basket_items: DataFrame) -> DataFrame:
        large_basket_items = basket_items.filter(
            meets_min_share("size", str(self.array_products), self.min_similarity)
        )
        ranked_items = running_totals(
            large_basket_items, ["buyers", "product_id"], by=["customer_id"], place="1"
        )
        prefixes = ranked_items.filter(self._could_suffice("size - place + 1"))
        prefixes = prefixes.select("customer_id", "size", "product_id")
        pair_columns = ("customer_id", "neighbour_id", "size", "other_size")
        candidates = (
            lookup(
                prefixes,
                prefixes.withColumnsRenamed(_NEIGHBOUR_ALIASES),
                "product_id",
                "inner",
            )
            .filter(f"greatest(size, other_size) > {self.array_products}")
            .filter(
                f"customer_id <> neighbour_id AND {self._suffice('least(size, other_size)')}"
            )
            .select(*pair_columns)
            .distinct()
        )
        neighbour_items = large_basket_items.selectExpr(
            "customer_id AS neighbour_id", "product_id"
        )
        return (
            lookup(large_basket_items, candidates, ["customer_id", "size"], "inner")
            .join(neighbour_items, ["neighbour_id", "product_id"], "left_semi")
            .groupBy(*pair_columns)
            .agg(*aliased_columns(common="int(count(*))"))
        )
