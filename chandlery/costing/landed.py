"""Landed unit costs: goods, freight and insurance converted to BRL, plus taxes."""

from pyspark.sql import DataFrame

from chandlery.functions import literal, aliased_columns
from chandlery.functions.dates import parse_sale_date
from chandlery.functions.measures import mean
from chandlery.functions.money import to_money_total
from chandlery.layers.silver import EXCHANGE_RATE


def clean_shipments(ledger: DataFrame) -> DataFrame:
    """Return deduplicated product shipments, with `day` and `landed` cost where available.

    The manually entered total is ignored because it rarely matches the sum of its components.
    """
    cost_usd = "custo_produto_usd + coalesce(custo_frete_usd, 0) + coalesce(custo_seguro_usd, 0)"
    exchange_rate = f"coalesce(taxa_cambio, {literal(EXCHANGE_RATE)})"
    landed_cost = to_money_total(
        f"({cost_usd}) * {exchange_rate} + coalesce(custo_impostos_brl, 0)"
    )
    return (
        ledger.filter("id_produto IS NOT NULL")
        .selectExpr(
            "id_importacao AS shipment_id",
            "id_produto AS product_id",
            f"{parse_sale_date('data_importacao')} AS day",
            f"{landed_cost} AS landed",
        )
        .distinct()
    )


def compute_landed_costs(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each imported product's mean and latest landed cost, and the gap to its master cost."""
    latest_shipment = "max(if(day IS NOT NULL AND landed IS NOT NULL, struct(day, shipment_id, landed), NULL))"
    metrics = aliased_columns(
        n_shipments="count(*)",
        n_priced="count(landed)",
        avg_landed=mean("landed"),
        last_date=f"{latest_shipment}.day",
        last_landed=f"{latest_shipment}.landed",
    )
    return (
        clean_shipments(ledger)
        .groupBy("product_id")
        .agg(*metrics)
        .join(
            products.selectExpr("product_id", "unit_cost AS master_cost"),
            "product_id",
            "left",
        )
        .selectExpr("*", f"{to_money_total('last_landed - master_cost')} AS gap")
    )
