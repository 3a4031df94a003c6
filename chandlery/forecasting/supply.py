"""Supply metrics from purchase orders: actual lead times, ordering costs and open quantities."""

from pyspark.sql import DataFrame

from chandlery.functions import aliased_columns
from chandlery.functions.measures import mean, only_if, percent, total
from chandlery.operators.dedup import last_per_key
from chandlery.operators.joins import lookup
from chandlery.operators.reshape import union_all


def compute_supply_terms(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the latest quoted lead time and actual delivery metrics per ordered or quoted product.

    Non-positive quotes, quantities, costs and lead times are ignored. `late_pct` is the percentage
    of deliveries that exceeded the quoted lead time, and `on_order` is the units in open orders.
    """
    quotes_df = quotes.filter("prazo_entrega_dias > 0").selectExpr(
        "id_produto AS product_id", "row_no", "prazo_entrega_dias AS quoted_days"
    )
    quotes_df = last_per_key(quotes_df, "product_id", "row_no").drop("row_no")
    orders_df = orders.select(
        *aliased_columns(
            product_id="id_produto",
            order_id="id_pedido",
            days=only_if(
                "data_entrega > data_pedido", "datediff(data_entrega, data_pedido)"
            ),
            cost=only_if("custo_pedido_brl > 0", "custo_pedido_brl"),
            open_units=only_if("data_entrega IS NULL AND quantidade > 0", "quantidade"),
        )
    )
    aggregates = aliased_columns(
        quoted_days="max(quoted_days)",
        n_orders="count(order_id)",
        n_deliveries="count(days)",
        lead_days=mean("days"),
        lead_days_std="stddev_samp(days)",
        late_pct=percent("count_if(days > quoted_days)", "count(days - quoted_days)"),
        cost_per_order=mean("cost"),
        on_order=total("open_units"),
    )
    orders_and_quotes = union_all(
        [lookup(orders_df, quotes_df, "product_id"), quotes_df]
    )
    return (
        orders_and_quotes.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(*aggregates)
    )
