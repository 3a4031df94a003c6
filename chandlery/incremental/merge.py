"""Merge delivered sales, customers, products and costs into the stored star schema.

A merge is driven by the delivered keys. It finds the records that supersede stored rows, locates
the fact files with affected sales, and writes only those files' rows plus the new sales, in a
single pass. All changes are published as one version, and reapplying a delivery is a no-op.
"""

from collections.abc import Mapping
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame

from chandlery.functions import column_map
from chandlery.incremental import tables
from chandlery.ingest.feeds import COSTS, CUSTOMERS, DELIVERY_ORDER, PRODUCTS, SALES
from chandlery.layers import gold, silver
from chandlery.operators.dedup import last_per_key, sort_key
from chandlery.operators.joins import (
    MAX_PUSHDOWN_KEYS,
    broadcast_if_small,
    semi_join_keys,
    lookup,
)
from chandlery.operators.reshape import union_all
from chandlery.session import run_concurrently
from chandlery.sources.lake import Lake
from chandlery.sources.scratch import materialize
from chandlery.sources.tables import Table

_DETAILS_STRUCT = f"struct({', '.join(tables.CUSTOMER_DETAIL_COLUMNS)})"


def get_new_sales(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Clean the delivered sales, keeping `file_id`, and return those with a new `sale_id`."""
    sales = silver.clean_sales(delivered, DELIVERY_ORDER, keep=["file_id"])
    existing_sales = semi_join_keys(
        stored, "sale_id", delivered.selectExpr("id AS sale_id")
    )
    return sales.join(existing_sales.select("sale_id"), "sale_id", "left_anti")


def insert_sales(lake: Lake, delivered: DataFrame) -> None:
    """Append new sales to the fact table without rewriting any existing files."""
    with lake.draft() as draft:
        new_sales = materialize(get_new_sales(delivered, draft.read(tables.FACT_SALES)))
        if not new_sales.isEmpty():
            draft.append(tables.FACT_SALES, _to_fact_rows(draft, new_sales))


def upsert_customers(lake: Lake, delivered: DataFrame, states: DataFrame) -> None:
    """Upsert each delivered customer, unless a later record has already been applied.

    Each row tracks its source record, so load order does not matter. It also retains its
    `original` details.
    """
    with lake.draft() as draft:
        updates = _get_newer_customers(draft, delivered, states)
        _upsert(draft, tables.DIM_CUSTOMERS, "customer_id", updates, pending=True)


def get_customer_changes(customers: DataFrame) -> DataFrame:
    """Return the customer dimension with each row's `change` type since the initial build."""
    change_expr = f"""CASE
        WHEN file_id IS NULL OR original = {_DETAILS_STRUCT} THEN 'unchanged'
        WHEN original IS NULL THEN 'inserted'
        ELSE 'updated'
    END AS change"""
    return customers.selectExpr(
        "customer_id", *tables.CUSTOMER_DETAIL_COLUMNS, change_expr, "file_id"
    )


def restate_costs(
    lake: Lake, delivered: DataFrame, exchange_rate: Decimal = silver.EXCHANGE_RATE
) -> None:
    """Upsert newer costs and recompute the sales of the affected products.

    Sales whose cost changed are kept in `restated_sales` until the next load that contains a
    newer cost.
    """
    with lake.draft() as draft:
        costs = _get_newer_costs(draft, delivered, exchange_rate)
        if draft.holds(tables.RESTATED_SALES) and costs.isEmpty():
            return
        affected_sales = semi_join_keys(
            draft.located(tables.FACT_SALES), "product_id", costs
        )
        restated = materialize(
            _flag_cost_changes(affected_sales, costs).filter("repriced")
        )
        affected_files = draft.places_of(tables.FACT_SALES, restated)
        existing_rows = draft.read_places(tables.FACT_SALES, affected_files)
        updated_rows = _apply_cost_updates(existing_rows, costs).select(
            *existing_rows.columns
        )
        run_concurrently(
            lake.spark,
            lambda: _upsert(
                draft, tables.SILVER_COSTS, "product_id", costs, pending=True
            ),
            lambda: draft.rewrite(tables.FACT_SALES, affected_files, updated_rows),
            lambda: draft.write(
                tables.RESTATED_SALES, restated.select(*tables.RESTATED_SALES.columns)
            ),
        )


def refresh_star(
    lake: Lake,
    delivered: Mapping[Table, DataFrame],
    states: DataFrame,
    exchange_rate: Decimal = silver.EXCHANGE_RATE,
) -> None:
    """Merge the bronze rows of all four feeds, keeping the fact consistent with the dimensions.

    Also propagates customer and cost updates left pending by their single-feed loads.
    """
    with lake.draft() as draft:
        fact = draft.located(tables.FACT_SALES)
        customers, costs, products, new_sales = run_concurrently(
            lake.spark,
            lambda: _get_newer_customers(
                draft, delivered[CUSTOMERS.table], states, with_pending=True
            ),
            lambda: _get_newer_costs(
                draft, delivered[COSTS.table], exchange_rate, with_pending=True
            ),
            lambda: _get_newer_products(draft, delivered[PRODUCTS.table]),
            lambda: materialize(get_new_sales(delivered[SALES.table], fact)),
        )
        affected_files, _, *product_inputs_changed = run_concurrently(
            lake.spark,
            lambda: draft.places_of(
                tables.FACT_SALES, _find_changed_sales(fact, customers, costs)
            ),
            partial(_upsert, draft, tables.DIM_CUSTOMERS, "customer_id", customers),
            partial(_upsert, draft, tables.SILVER_COSTS, "product_id", costs),
            partial(_upsert, draft, tables.SILVER_PRODUCTS, "product_id", products),
        )
        write_tasks = []
        if any(product_inputs_changed):
            product_inputs = map(
                draft.read, (tables.SILVER_PRODUCTS, tables.SILVER_COSTS)
            )
            write_tasks.append(
                partial(
                    draft.write,
                    tables.DIM_PRODUCTS,
                    gold.build_dim_products(*product_inputs),
                )
            )
        if affected_files or not new_sales.isEmpty():
            existing_rows = draft.read_places(tables.FACT_SALES, affected_files)
            restated = _apply_cost_updates(
                _apply_channel_updates(existing_rows, customers), costs
            )
            fact_rows = restated.select(*existing_rows.columns).unionByName(
                _to_fact_rows(draft, new_sales)
            )
            write_tasks.append(
                partial(draft.rewrite, tables.FACT_SALES, affected_files, fact_rows)
            )
        run_concurrently(lake.spark, *write_tasks)


def _get_newer_records(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    with_pending: bool,
    **aggregates: str,
) -> DataFrame:
    """Return the latest incoming record per key, if it is newer than the stored row.

    With `with_pending`, pending stored rows are treated as incoming records too.
    """
    settled_expr = "nullif(pending IS NOT TRUE, false)" if with_pending else "true"
    stored = stored.withColumns(column_map(settled=settled_expr))
    matched_rows = stored.filter("settled").join(
        incoming.select(key).distinct(), key, "left_semi"
    )
    # Break ties in favour of the settled row, so replaying its source record is a no-op.
    order = sort_key([*DELIVERY_ORDER, "settled"])
    candidates = union_all([matched_rows, stored.filter("settled IS NULL"), incoming])
    return materialize(
        last_per_key(candidates, key, order, **aggregates).filter("settled IS NULL")
    )


def _get_newer_customers(
    lake: Lake, delivered: DataFrame, states: DataFrame, with_pending: bool = False
) -> DataFrame:
    incoming = silver.clean_customers(delivered, states, DELIVERY_ORDER).drop(
        "raw_location"
    )
    stored = lake.read(tables.DIM_CUSTOMERS).selectExpr(
        "* EXCEPT (original)",
        f"if(file_id IS NULL, {_DETAILS_STRUCT}, original) AS first_seen",
    )
    return _get_newer_records(
        stored, incoming, "customer_id", with_pending, original="max(first_seen)"
    )


def _get_newer_costs(
    lake: Lake, delivered: DataFrame, exchange_rate: Decimal, with_pending: bool = False
) -> DataFrame:
    usd_price = silver.latest_usd_price("historic_data")
    incoming = (
        delivered.selectExpr(
            "product_id", f"{usd_price} AS unit_cost_usd", *DELIVERY_ORDER
        )
        .withColumns(
            column_map(unit_cost_brl=silver.usd_to_brl("unit_cost_usd", exchange_rate))
        )
        .filter("unit_cost_brl IS NOT NULL")
    )
    return _get_newer_records(
        lake.read(tables.SILVER_COSTS), incoming, "product_id", with_pending
    )


def _get_newer_products(lake: Lake, delivered: DataFrame) -> DataFrame:
    incoming = silver.standardize_products(delivered, keep=DELIVERY_ORDER)
    return _get_newer_records(
        lake.read(tables.SILVER_PRODUCTS), incoming, "product_id", with_pending=False
    )


def _upsert(
    lake: Lake, table: Table, key: str, newer: DataFrame, pending: bool = False
) -> bool:
    """Upsert `newer` into the table by key, and return whether anything was written."""
    if newer.isEmpty():
        return False
    newer = newer.withColumns(column_map(pending=str(pending))).select(*table.columns)
    lake.write(table, newer.unionByName(lake.read(table).join(newer, key, "left_anti")))
    return True


def _to_fact_rows(lake: Lake, sales: DataFrame) -> DataFrame:
    customers = lake.read(tables.DIM_CUSTOMERS)
    costs = lake.read(tables.SILVER_COSTS)
    return gold.build_fact_sales(sales, customers, costs, keep=["file_id"])


def _apply_cost_updates(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Recompute cost and profit from updated costs, keeping `old_cost` and `old_profit`."""
    sales = sales.withColumns(column_map(old_cost="cost", old_profit="profit"))
    with_unit_cost = lookup(
        sales, costs.select("product_id", "unit_cost_brl"), "product_id"
    )
    return gold.with_cost_and_profit(
        with_unit_cost, f"if(unit_cost_brl IS NULL, old_cost, {gold.SALE_COST})"
    )


def _apply_channel_updates(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Recompute the sales channel from updated customers, keeping `old_channel`."""
    with_state = lookup(sales, customers.select("customer_id", "state"), "customer_id")
    channel_expr = f"if(state IS NULL, channel, {gold.SALE_CHANNEL})"
    return with_state.withColumns(
        column_map(old_channel="channel", channel=channel_expr)
    )


def _flag_cost_changes(sales: DataFrame, costs: DataFrame) -> DataFrame:
    return _apply_cost_updates(sales, costs).withColumns(
        column_map(repriced="NOT cost <=> old_cost")
    )


def _flag_channel_changes(sales: DataFrame, customers: DataFrame) -> DataFrame:
    return _apply_channel_updates(sales, customers).withColumns(
        column_map(rerouted="channel <> old_channel")
    )


def _find_changed_sales(
    fact: DataFrame, customers: DataFrame, costs: DataFrame
) -> DataFrame:
    """Return the stored sales whose channel or cost changes, possibly with duplicates.

    Small key sets are pushed down one column at a time, because file skipping only works that way.
    If either key set is large, a single full scan of the fact table covers both.
    """
    states = customers.select("customer_id", "state")
    unit_costs = costs.select("product_id", "unit_cost_brl")
    updates_by_key = {"customer_id": states, "product_id": unit_costs}
    if all(
        len(df.take(MAX_PUSHDOWN_KEYS + 1)) <= MAX_PUSHDOWN_KEYS
        for df in updates_by_key.values()
    ):
        fact = union_all(
            semi_join_keys(fact, key, df) for key, df in updates_by_key.items()
        )
    else:
        states = broadcast_if_small(states)
        unit_costs = broadcast_if_small(unit_costs)
    return _flag_channel_changes(_flag_cost_changes(fact, unit_costs), states).filter(
        "repriced OR rerouted"
    )
