"""The `Table` definition class and the schemas of the source tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their SQL types, and storage layout.

    Columns are optional for tables with no downstream jobs, such as reports. See `sources.layout`
    for `cluster_by` and `indexed`, `sources.catalog` for `bucket_by`, `sources.versions` for
    `versioned`, and `sources.slim` for `implied` (derived columns). `compression` defaults to the
    session's codec.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    indexed: tuple[str, ...] = ()
    bucket_by: str | None = None
    versioned: bool = False
    implied: Mapping[str, str] = field(default_factory=dict)
    compression: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string, as used in a CREATE TABLE statement."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def with_columns(self, **columns: str) -> "Table":
        """Return a copy with additional columns, which read as null from files that lack them."""
        return replace(self, columns={**self.columns, **columns})

    def check(self, schema: StructType) -> None:
        """Raise `SchemaMismatchError` if any declared column is missing or has the wrong type."""
        actual_types = {
            column.name: column.dataType.simpleString() for column in schema
        }
        mismatches = [
            f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
            for name, expected_type in self.columns.items()
            if actual_types.get(name) != expected_type
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")


# Schemas of the four feeds, with fields in source file order.
SALE_FIELDS = {
    "id": "bigint",
    "id_client": "bigint",
    "id_product": "bigint",
    "qtd": "int",
    "total": "double",
    "sale_date": "string",
}
PRODUCT_FIELDS = {
    "name": "string",
    "price": "string",
    "code": "bigint",
    "actual_category": "string",
}
CUSTOMER_FIELDS = {
    "full_name": "string",
    "location": "string",
    "code": "bigint",
    "email": "string",
}
COST_FIELDS = {
    "product_id": "bigint",
    "product_name": "string",
    "category": "string",
    "historic_data": "array<struct<start_date:string,usd_price:double>>",
}

BRONZE_SALES = Table(
    "bronze_sales", {"row_no": "bigint", **SALE_FIELDS, "received_at": "timestamp"}
)
BRONZE_PRODUCTS = Table("bronze_products", {"row_no": "bigint", **PRODUCT_FIELDS})
BRONZE_CUSTOMERS = Table("bronze_customers", {"row_no": "bigint", **CUSTOMER_FIELDS})
BRONZE_COSTS = Table("bronze_costs", {"row_no": "bigint", **COST_FIELDS})
BRONZE_TABLES = (BRONZE_SALES, BRONZE_PRODUCTS, BRONZE_CUSTOMERS, BRONZE_COSTS)

STATE_NAMES = Table("state_names", {"uf": "string", "state_name": "string"})

LANDING_FILES = Table(
    "landing_files",
    {
        "file_id": "bigint",
        "dataset": "string",
        "file_name": "string",
        "dropped_at": "timestamp",
        "content": "string",
    },
)

ERP_ORDER_LINES = Table(
    "erp_order_lines",
    {
        "id_venda": "string",
        "data_venda": "string",
        "id_cliente": "string",
        "id_produto": "string",
        "quantidade": "int",
        "preco_unitario": "decimal(12,2)",
        "desconto_pct": "decimal(5,2)",
        "canal_venda": "string",
        "status_venda": "string",
    },
)
ERP_PRODUCTS = Table(
    "erp_products",
    {
        "id_produto": "string",
        "nome_produto": "string",
        "categoria": "string",
        "subcategoria": "string",
        "preco_custo": "decimal(12,2)",
        "preco_venda": "decimal(12,2)",
        "estoque_atual": "int",
        "fornecedor": "string",
        "sku": "string",
        "peso_kg": "double",
        "unidade": "string",
    },
)
# Phone, tax number and postcode are omitted from the schema so that no job ever reads them.
ERP_CUSTOMERS = Table(
    "erp_customers",
    {
        "id_cliente": "string",
        "nome_completo": "string",
        "email": "string",
        "cidade": "string",
        "estado": "string",
        "data_cadastro": "string",
        "segmento_cliente": "string",
        "canal_aquisicao": "string",
    },
)
ERP_IMPORTS = Table(
    "erp_imports",
    {
        "id_importacao": "string",
        "id_produto": "string",
        "data_importacao": "string",
        "custo_produto_usd": "decimal(12,2)",
        "custo_frete_usd": "decimal(12,2)",
        "custo_seguro_usd": "decimal(12,2)",
        "custo_impostos_brl": "decimal(12,2)",
        "taxa_cambio": "decimal(8,4)",
        "custo_total_brl": "decimal(12,2)",
        "fornecedor_pais": "string",
        "condicao_pagamento": "string",
    },
)
ERP_PURCHASE_ORDERS = Table(
    "erp_purchase_orders",
    {
        "id_pedido": "bigint",
        "id_produto": "string",
        "quantidade": "int",
        "data_pedido": "date",
        "data_entrega": "date",
        "custo_pedido_brl": "decimal(12,2)",
    },
)
ERP_LEAD_TIMES = Table(
    "erp_lead_times",
    {"row_no": "bigint", "id_produto": "string", "prazo_entrega_dias": "int"},
)
