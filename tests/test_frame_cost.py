"""Tests for the shuffle cost of building the dashboard table."""

from chandlery.layers.jobs import dashboard_frame
from chandlery.operators import joins
from tests.compare import assert_tables_equal, run_reference_query
from tests.plans import NO_BROADCAST_CONF, get_shuffle_stats
from tests.tables import sales


def test_sales_with_hot_customer_and_product_keys_are_not_shuffled(
    spark, make_source, configure, monkeypatch
):
    sale_rows = (
        (n, max(n - 89, 0), max(10 - n, 0), 1, 9.0, "2024-01-05") for n in range(100)
    )
    source = make_source(
        bronze_sales=sales(*sale_rows),
        bronze_products=[(n, f"Boia {n}", "200", n, "Ancoragem") for n in range(9)],
        bronze_customers=[(n, f"ana {n}", "Vila/SC", n, None) for n in range(9)],
    )
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 200)
    df = dashboard_frame(spark, source)
    assert (
        sum(
            n_rows
            for node_text, n_rows in get_shuffle_stats(df)
            if "sale_id" in node_text
        )
        == 20
    )
    assert_tables_equal(df, run_reference_query("dashboard_frame", source))
