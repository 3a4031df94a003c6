"""Frequent itemset (kit) mining and association rules for cross-selling."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from chandlery.functions import literal, aliased_columns
from chandlery.functions.measures import percent, meets_min_share
from chandlery.operators.joins import lookup
from chandlery.operators.reshape import union_all
from chandlery.recommend.pairs import count_pairs, with_both_ends
from chandlery.recommend.purchases import Purchases
from chandlery.sources.scratch import materialize

MAX_KIT_SIZE = 5


@dataclass(frozen=True)
class SupportThreshold:
    """Minimum support for an itemset, as both a customer count and a share of all customers."""

    customers: int = 20
    share: float = 0.001

    def among(self, n_customers: int) -> int:
        """Return the minimum buyer count that satisfies both thresholds."""
        return max(self.customers, math.ceil(Fraction(str(self.share)) * n_customers))


def find_frequent_itemsets(
    purchases: DataFrame, min_customers: int, max_size: int
) -> DataFrame:
    """Return every frequent itemset of up to `max_size` products as a sorted array `kit`.

    Itemsets are extended one product at a time, and only along frequent pairs, to avoid
    enumerating every subset of a large basket. Products are added from least to most frequent,
    which limits fan-out from best-sellers. MLlib's FP-growth cannot cap the itemset size, and
    would not finish once enough resellers share a few dozen products.
    """

    def count_frequent(df: DataFrame, key: str) -> DataFrame:
        counts = df.groupBy(key).agg(*aliased_columns(n_customers="count(*)"))
        return materialize(counts.filter(f"n_customers >= {min_customers}"))

    frequent_products = count_frequent(purchases, "product_id")
    edges = materialize(
        _frequent_pair_edges(purchases, frequent_products, min_customers)
    )
    customer_edges = materialize(
        lookup(
            purchases.toDF("customer_id", "last"),
            edges.drop("n_customers"),
            "last",
            "inner",
        ).join(
            purchases.toDF("customer_id", "next"), ["customer_id", "next"], "left_semi"
        )
    )
    levels = [
        frequent_products.selectExpr("array(product_id) AS kit", "n_customers"),
        edges.selectExpr("array(last, next) AS kit", "n_customers"),
    ]
    customer_itemsets = customer_edges.selectExpr(
        "customer_id", "array(last, next) AS kit", "next AS last"
    )
    while len(levels) < max_size and not levels[-1].isEmpty():
        candidates = customer_itemsets.join(
            customer_edges, ["customer_id", "last"]
        ).selectExpr("customer_id", "array_append(kit, next) AS kit", "next AS last")
        levels.append(count_frequent(candidates, "kit"))
        customer_itemsets = lookup(candidates, levels[-1], "kit", "left_semi")
    return union_all(levels[:max_size]).selectExpr(
        "sort_array(kit) AS kit", "n_customers"
    )


def _frequent_pair_edges(
    purchases: DataFrame, products: DataFrame, min_customers: int
) -> DataFrame:
    """Return frequent pairs as directed edges from the less frequent product, `last`, to `next`."""
    pairs = count_pairs(
        lookup(purchases, products, "product_id", "left_semi"), min_customers
    )
    return with_both_ends(pairs, products, "buyers_{side}").selectExpr(
        "if(buyers_a <= buyers_b, product_a, product_b) AS last",
        "if(buyers_a <= buyers_b, product_b, product_a) AS next",
        "common_customers AS n_customers",
    )


def _kit_to_string(column: str) -> str:
    return f"array_join(CAST({column} AS array<string>), ',')"


def frequent_kits(
    purchases: Purchases,
    min_support: SupportThreshold = SupportThreshold(),
    max_size: int = MAX_KIT_SIZE,
) -> DataFrame:
    """Return the itemsets of two or more products that meet `min_support`."""
    total_customers = purchases.n_customers()
    itemsets = find_frequent_itemsets(
        purchases.rows(), min_support.among(total_customers), max_size
    )
    return itemsets.filter("size(kit) > 1").select(
        *aliased_columns(
            kit=_kit_to_string("kit"),
            n_products="size(kit)",
            n_customers="n_customers",
            support_pct=percent("n_customers", literal(total_customers)),
        )
    )


def association_rules(
    purchases: Purchases,
    min_support: SupportThreshold = SupportThreshold(),
    min_confidence: float = 0.5,
    max_size: int = MAX_KIT_SIZE,
) -> DataFrame:
    """Return single-consequent association rules that meet `min_support` and `min_confidence`."""
    total_customers = purchases.n_customers()
    itemsets = find_frequent_itemsets(
        purchases.rows(), min_support.among(total_customers), max_size
    )
    item_counts = itemsets.filter("size(kit) = 1").selectExpr("kit[0]", "n_customers")
    rules = (
        itemsets.filter("size(kit) > 1")
        .selectExpr("*", "explode(kit) AS consequent")
        .selectExpr("*", "array_remove(kit, consequent) AS antecedent")
    )
    rules = lookup(rules, itemsets.toDF("antecedent", "n_if"), "antecedent")
    rules = lookup(rules, item_counts.toDF("consequent", "n_then"), "consequent")
    return rules.filter(
        meets_min_share("n_customers", "n_if", min_confidence)
    ).selectExpr(
        f"{_kit_to_string('antecedent')} AS antecedent",
        "consequent",
        "n_customers",
        f"{percent('n_customers', literal(total_customers))} AS support_pct",
        "n_customers / n_if AS confidence",
        f"n_customers / n_if / (n_then / {total_customers}) AS lift",
    )
