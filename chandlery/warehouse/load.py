"""Create and load the warehouse tables in the Spark catalog. Every step is idempotent."""

from pyspark.sql import DataFrame, SparkSession

from chandlery.functions import literal
from chandlery.functions.measures import money_total
from chandlery.functions.money import to_money_total
from chandlery.operators.buckets import find_hot_keys, salted_join_sql, add_salted_keys
from chandlery.operators.joins import lookup
from chandlery.operators.reshape import sized_for, union_all
from chandlery.session import run_concurrently
from chandlery.sources import tables as sources
from chandlery.sources.catalog import Database, estimate_bucket_count
from chandlery.sources.lake import Lake
from chandlery.warehouse import dimensions, lines, tables


class WarehouseLoader(Database):
    """Loads the star schema under `target` from the exports in `source`.

    The fact table and customer dimension are co-bucketed, so the view joins them without a shuffle.
    The default bucket count is based on the first export, at about a million lines per bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None = None,
        database: str | None = None,
        buckets: int | None = None,
    ):
        self.exports = Lake(spark, source)
        buckets = buckets or estimate_bucket_count(
            self.exports, sources.ERP_ORDER_LINES
        )
        super().__init__(spark, target, database, buckets)
        self.view = f"{self.database}.{tables.WIDE_VIEW}"

    def load(self) -> None:
        """Load the dimensions, then the fact and quarantine tables, and create the wide view."""
        run_concurrently(
            self.spark,
            self.load_calendar,
            self.load_channels,
            self.load_customers,
            self.load_products,
        )
        self.load_lines()
        from_sql = self.name(tables.FACT_LINES)
        hot_keys_table = self.name(tables.HOT_KEYS)
        for table, attributes in (
            (tables.DIM_CUSTOMERS, tables.CUSTOMER_ATTRIBUTES),
            (tables.DIM_PRODUCTS, tables.PRODUCT_ATTRIBUTES),
        ):
            from_sql = f"({salted_join_sql(from_sql, self.name(table), hot_keys_table, table.bucket_by, attributes)})"
        columns = ", ".join(tables.WIDE_VIEW_COLUMNS)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.view} AS SELECT {columns} FROM {from_sql}"
        )

    def load_calendar(self) -> DataFrame:
        """Insert missing dates for the preset years and for every year that has an order."""
        existing_df = self.create(tables.DIM_DATE)
        dates_df = dimensions.build_date_dimension(
            self.exports.read(sources.ERP_ORDER_LINES)
        )
        return self.insert(
            tables.DIM_DATE, dates_df.join(existing_df, "date_key", "left_anti")
        )

    def load_channels(self) -> DataFrame:
        """Insert missing channels from the presets and order lines. Existing IDs never change."""
        existing_df = self.create(tables.DIM_CHANNEL)
        raw_df = self.exports.read(sources.ERP_ORDER_LINES)
        return self.insert(
            tables.DIM_CHANNEL, dimensions.find_new_channels(raw_df, existing_df)
        )

    def load_customers(self) -> DataFrame:
        """Overwrite the customer dimension."""
        self.create(tables.DIM_CUSTOMERS)
        raw_df = self.exports.read(sources.ERP_CUSTOMERS)
        customers_df = dimensions.customers(
            raw_df, self.exports.read(sources.STATE_NAMES)
        )
        with sized_for(self.spark, raw_df.count()):
            return self.insert(tables.DIM_CUSTOMERS, customers_df, overwrite=True)

    def load_products(self) -> DataFrame:
        """Overwrite the product dimension."""
        self.create(tables.DIM_PRODUCTS)
        raw_df = self.exports.read(sources.ERP_PRODUCTS)
        with sized_for(self.spark, raw_df.count()):
            return self.insert(
                tables.DIM_PRODUCTS, dimensions.products(raw_df), overwrite=True
            )

    def load_lines(self) -> DataFrame:
        """Overwrite the fact and quarantine tables. Channels and products must be loaded first.

        Each export is a full snapshot and its lines have no primary key, so this is a full refresh.
        """
        raw_df = self.exports.read(sources.ERP_ORDER_LINES)
        with sized_for(self.spark, raw_df.count()):
            return self._replace_lines(raw_df)

    def _replace_lines(self, raw_df: DataFrame) -> DataFrame:
        for table in (tables.FACT_LINES, tables.HOT_KEYS, tables.QUARANTINE):
            self.create(table)
        join_keys_df = raw_df.selectExpr(
            "id_cliente AS customer_id", "id_produto AS product_id"
        )
        hot_keys_df = find_hot_keys(join_keys_df, tables.SLOT_KEY_COLUMNS, self.buckets)
        stored_hot_keys_df, _ = run_concurrently(
            self.spark,
            lambda: self.insert(tables.HOT_KEYS, hot_keys_df, overwrite=True),
            lambda: self.insert(
                tables.QUARANTINE, lines.get_rejected_lines(raw_df), overwrite=True
            ),
        )
        # Read products as plain files, without bucketing, so Spark can split skewed join partitions.
        products_df = self.lake.read(tables.DIM_PRODUCTS)
        priced_df = lines.build_priced_lines(
            lines.repartition_for_dedup(raw_df), products_df
        )
        enriched_df = lookup(
            priced_df, self.read(tables.DIM_CHANNEL).drop("preset"), "channel"
        )
        salted_df = add_salted_keys(
            lines.add_partition_columns(enriched_df),
            tables.SLOT_KEY_COLUMNS,
            stored_hot_keys_df,
        )
        fact_id_sql = "monotonically_increasing_id()"
        fact_df = self.insert(
            tables.FACT_LINES, salted_df, overwrite=True, fact_id=fact_id_sql
        )
        return fact_df.drop(*tables.LAYOUT_COLUMNS)

    def inventory(self) -> DataFrame:
        """Return each object's row count, plus total net revenue for the fact table and view."""
        dfs_by_name = {table.name: self.read(table) for table in tables.TABLES}
        dfs_by_name["quarantine"] = dfs_by_name.pop(tables.QUARANTINE.name)
        dfs_by_name[tables.WIDE_VIEW] = self.spark.table(self.view)
        return union_all(
            df.selectExpr(
                f"{literal(name)} AS object_name",
                "count(*) AS n_rows",
                f"{money_total('net') if 'net' in df.columns else to_money_total('NULL')} AS net",
            )
            for name, df in dfs_by_name.items()
        )
