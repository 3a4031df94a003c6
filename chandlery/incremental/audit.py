"""Data quality checks that audit a star schema refresh against the published sales."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from chandlery.functions import column_map, literal, aliased_columns
from chandlery.layers.tables import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    STAR_PRIMARY_KEYS,
)
from chandlery.operators.joins import lookup
from chandlery.sources.lake import Lake


class AuditCheck(NamedTuple):
    """A check that allows at most `max_pct` percent of the sales in scope to match `fails`.

    `among` sets the scope: either `stored` or `new` sales.
    """

    among: str
    fails: str
    max_pct: float


DEFAULT_CHECKS = {
    "sale_lost": AuditCheck("stored", "new IS NULL", 0),
    "revenue_changed": AuditCheck(
        "stored", "new IS NOT NULL AND NOT old.net <=> new.net", 0
    ),
    "turned_to_loss": AuditCheck("stored", "old.profit >= 0 AND new.profit < 0", 10),
    "without_revenue": AuditCheck("new", "coalesce(new.net, 0) <= 0", 10),
    "without_cost": AuditCheck("new", "new.cost IS NULL", 25),
    "unknown_customer": AuditCheck("new", "known_customer_id IS NULL", 10),
    "unknown_product": AuditCheck("new", "known_product_id IS NULL", 10),
}

_SCOPE_FILTERS = {"stored": "old IS NOT NULL", "new": "old IS NULL"}


def override_check_limits(limits: Mapping[str, float]) -> dict[str, AuditCheck]:
    """Return `DEFAULT_CHECKS` with `max_pct` overridden for the checks named in `limits`."""
    if unknown := limits.keys() - DEFAULT_CHECKS.keys():
        raise ValueError(
            f"unknown checks {sorted(unknown)}; there are {list(DEFAULT_CHECKS)}"
        )
    return DEFAULT_CHECKS | {
        name: DEFAULT_CHECKS[name]._replace(max_pct=pct) for name, pct in limits.items()
    }


def audit_refresh(
    before: Lake, after: Lake, checks: Mapping[str, AuditCheck] = DEFAULT_CHECKS
) -> DataFrame:
    """Return one row per `check_name` with `n_sales`, `n_failed` and whether the check `passed`.

    A check with no sales in scope passes. The refresh is `accepted` if every check passes. Files
    shared by both versions are only counted, so the cost scales with the size of the change.
    Stored sales that cannot fail any check are filtered out before the dimension joins.
    """
    old_sales = before.read_apart_from(after, FACT_SALES).selectExpr(
        "sale_id", "struct(net, profit) old"
    )
    sales = after.read_apart_from(before, FACT_SALES).selectExpr(
        "sale_id", "customer_id", "product_id", "struct(net, cost, profit) AS new"
    )
    candidate_filter = " OR ".join(
        [_SCOPE_FILTERS["new"], *map(_failure_candidate_filter, checks.values())]
    )
    sales = old_sales.join(sales, "sale_id", "full").filter(candidate_filter)
    for table in (DIM_CUSTOMERS, DIM_PRODUCTS):
        key = STAR_PRIMARY_KEYS[table]
        sales = lookup(
            sales, after.read(table).selectExpr(key, f"true AS known_{key}"), key
        )

    scope_counts = {
        "stored": f"{before.read(FACT_SALES).count()}L",
        "new": f"count_if({_SCOPE_FILTERS['new']})",
    }
    check_exprs = (
        f"struct({literal(name)} AS check_name, {scope_counts[check.among]} AS n_sales, "
        f"count_if({_SCOPE_FILTERS[check.among]} AND {check.fails}) AS n_failed, "
        f"{literal(float(check.max_pct))} AS max_pct)"
        for name, check in checks.items()
    )
    metrics = sales.agg(*aliased_columns(checks=f"array({', '.join(check_exprs)})"))
    pass_condition = "100 * c.n_failed <= c.max_pct * c.n_sales"
    results = metrics.withColumns(
        column_map(accepted=f"forall(checks, c -> {pass_condition})")
    )
    return results.selectExpr("explode(checks) AS c", "accepted").selectExpr(
        "c.*", f"{pass_condition} AS passed", "accepted"
    )


def _failure_candidate_filter(check: AuditCheck) -> str:
    """Return a predicate for the sales that may fail a check, without using dimension columns."""
    if "known_" in check.fails:
        return _SCOPE_FILTERS[check.among]
    return f"({_SCOPE_FILTERS[check.among]} AND {check.fails})"
