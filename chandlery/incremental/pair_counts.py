"""Incrementally maintained counts of the customers who bought each pair of products."""

from pyspark.sql import DataFrame

from chandlery.functions import aliased_columns
from chandlery.incremental.merge import get_new_sales
from chandlery.operators.joins import semi_join_keys, lookup
from chandlery.recommend import pairs
from chandlery.recommend.pairs import PAIR
from chandlery.recommend.purchases import PURCHASE
from chandlery.sources.keyed_log import KeyedLog
from chandlery.sources.lake import BatchTable, Lake
from chandlery.sources.scratch import materialize
from chandlery.sources.tables import Table

COUNTED_SALES = Table("basket_sales", dict.fromkeys(["sale_id", *PURCHASE], "bigint"))
PURCHASES = Table(
    "basket_purchases",
    dict.fromkeys(PURCHASE, "bigint"),
    cluster_by=tuple(PURCHASE),
    indexed=tuple(PURCHASE),
)
PAIR_COUNTS = Table(
    "basket_pair_counts",
    dict.fromkeys([*PAIR, "customers_before", "customers_after"], "bigint"),
)


class PairCounts:
    """A store of product pairs with at least `min_customers` buyers, and their sales and purchases.

    Each load is a numbered batch containing only the pairs whose count increased. Counts are
    written last, so an interrupted load is retried under the same batch number. Each value of
    `min_customers` has a separate store. Purchases are indexed by both customer and product, so a
    small load reads only the relevant rows.
    """

    def __init__(self, lake: Lake, min_customers: int = 2, block: int = pairs.BLOCK):
        self.min_customers = min_customers
        self.block = block
        lake = (
            lake
            if min_customers == 2
            else lake.within(f"pairs_from_{min_customers}_customers")
        )
        self.sales = BatchTable(lake, COUNTED_SALES)
        self.sale_ids = KeyedLog(lake, self.sales, "sale_id")
        self.purchases = BatchTable(lake, PURCHASES)
        self.counts = BatchTable(lake, PAIR_COUNTS)

    def is_started(self) -> bool:
        """Return whether the initial counts have been written."""
        return self.counts.last_number() >= 0

    def start(self, sales: DataFrame) -> None:
        """Write the initial pair counts from historical sales."""
        purchases = self.purchases.write(
            0, _get_distinct_purchases(self.sales.write(0, sales))
        )
        self._store_gains(0, purchases.selectExpr("*", "true AS fresh"))

    def add(self, delivered: DataFrame) -> None:
        """Update the pair counts with the delivered sales that have not been counted yet."""
        batch_id = self.counts.last_number() + 1
        counted_ids = self.sale_ids.read(
            batch_id, delivered.selectExpr("id AS sale_id")
        )
        new_sales = self.sales.write(batch_id, get_new_sales(delivered, counted_ids))
        if batch_id > 1 and new_sales.isEmpty():
            return
        self.sale_ids.merge(batch_id)
        history = self.purchases.read(before=batch_id)
        customer_history = materialize(
            semi_join_keys(history, "customer_id", new_sales)
        )
        new_purchases = self.purchases.write(
            batch_id,
            _get_distinct_purchases(new_sales).join(
                customer_history, PURCHASE, "left_anti"
            ),
        )

        # A pair's count can only increase if it occurs in a basket with a new purchase, and every
        # buyer of such a pair has bought one of the newly purchased products.
        changed_baskets = new_purchases.unionByName(
            _filter_by_matching_key(customer_history, new_purchases, "customer_id")
        )
        buyers = materialize(
            new_purchases.unionByName(
                semi_join_keys(history, "product_id", new_purchases)
            )
        )
        relevant_history = _filter_by_matching_key(
            semi_join_keys(history, "customer_id", buyers),
            changed_baskets,
            "product_id",
        )
        existing_purchases = relevant_history.selectExpr(*PURCHASE, "false AS fresh")
        self._store_gains(
            batch_id,
            materialize(
                existing_purchases.union(new_purchases.selectExpr(*PURCHASE, "true"))
            ),
        )

    def current(self) -> DataFrame:
        """Return every stored pair with its `common_customers`, equivalent to a full recount."""
        versions_by_pair = self.counts.read().groupBy(*PAIR)
        return versions_by_pair.agg(
            *aliased_columns(common_customers="max(customers_after)")
        )

    def last_gains(self) -> DataFrame:
        """Return before and after counts for pairs incremented by the last load of new sales."""
        return self.counts.batch(self.counts.last_number())

    def _store_gains(self, batch_id: int, purchases: DataFrame) -> None:
        both_existing = "int(NOT a.fresh AND NOT b.fresh)"
        counts = pairs.count_pairs(
            purchases, self.min_customers, self.block, customers_before=both_existing
        ).withColumnRenamed("common_customers", "customers_after")
        self.counts.write(batch_id, counts.filter("customers_after > customers_before"))


def _get_distinct_purchases(sales: DataFrame) -> DataFrame:
    return sales.select(*PURCHASE).dropna().distinct()


def _filter_by_matching_key(
    purchases: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    return lookup(purchases, keys_df.select(key).distinct(), key, "left_semi")
