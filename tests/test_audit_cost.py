"""Tests for the shuffle volume of the refresh audit."""

from chandlery.incremental.audit import AuditCheck, audit_refresh
from chandlery.incremental.tables import FACT_SALES, REFRESHED_TABLES
from chandlery.layers.model import Layers
from chandlery.sources.lake import Lake
from tests.compare import collect_sorted_rows
from tests.plans import NO_BROADCAST_CONF, get_shuffle_stats
from tests.tables import sales


def test_rewritten_but_unchanged_sales_skip_dimension_joins(
    spark, make_source, target, configure
):
    source = make_source(
        bronze_sales=sales(*((n, n % 2, 1, 1, 9.0, "2024-01-05") for n in range(50))),
        bronze_products=[(1, "Boia", "200", 1, "Ancoragem")],
        bronze_customers=[(1, "ana", "Vila/SP", 1, None)],
    )
    lake = Lake(spark, target)
    Layers(spark, source).start(lake, *REFRESHED_TABLES)
    after = lake.as_of()
    lake.write(FACT_SALES, lake.read(FACT_SALES).filter("sale_id >= 4"))
    before = lake.as_of()

    configure(NO_BROADCAST_CONF)
    report_df = audit_refresh(before, after)
    shuffled_row_counts = [
        n_rows
        for description, n_rows in get_shuffle_stats(report_df)
        if "new:struct" in description
    ]
    assert sorted(shuffled_row_counts) == [4, 4, 50]
    failed_checks = collect_sorted_rows(
        report_df.filter("n_failed > 0"), "check_name", "n_failed"
    )
    assert failed_checks == [("unknown_customer", 2), ("without_cost", 4)]

    orphan_checks = {"orphan": AuditCheck("stored", "known_customer_id IS NULL", 0)}
    assert collect_sorted_rows(
        audit_refresh(before, after, orphan_checks), "n_sales", "n_failed"
    ) == [(46, 23)]
