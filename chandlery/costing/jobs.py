"""Jobs that analyse the cost of goods."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from chandlery.costing import as_of, landed
from chandlery.layers.model import Layers
from chandlery.layers.silver import EXCHANGE_RATE
from chandlery.sources.tables import BRONZE_COSTS, ERP_IMPORTS
from chandlery.warehouse.model import WarehouseModel


def cost_as_of_sale(
    spark: SparkSession, source: str, exchange_rate: Decimal = EXCHANGE_RATE
) -> DataFrame:
    """Cost each sale at the import price as of its date and compare with using the latest price."""
    layers = Layers(spark, source)
    return as_of.cost_as_of_sale(
        layers.sales, layers.lake.read(BRONZE_COSTS), exchange_rate
    )


def landed_import_costs(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product's landed cost from the import ledger and compare it with master data."""
    warehouse = WarehouseModel(spark, source)
    return landed.compute_landed_costs(
        warehouse.lake.read(ERP_IMPORTS), warehouse.products
    )
