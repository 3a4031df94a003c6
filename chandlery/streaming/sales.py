"""Streaming jobs for the sales feed."""

from abc import abstractmethod

from pyspark.sql import DataFrame

from chandlery.functions import column_map, aliased_columns
from chandlery.functions.dates import to_utc_date
from chandlery.functions.measures import money_total, total
from chandlery.functions.money import MONEY_TOTAL, to_money_total
from chandlery.layers import gold, silver
from chandlery.layers.tables import FACT_SALES
from chandlery.operators.joins import anti_join_keys, lookup
from chandlery.operators.ranking import running_totals
from chandlery.operators.reshape import union_all
from chandlery.session import run_concurrently
from chandlery.sources.keyed_log import KeyedLog
from chandlery.sources.lake import BatchTable, Lake
from chandlery.sources.scratch import short_lived_scratch
from chandlery.sources.tables import BRONZE_SALES, Table
from chandlery.streaming.runner import StreamingJob

_ARRIVAL_FIELDS = {"row_no": "bigint", "received_at": "timestamp"}
_STREAMED_FACT_FIELDS = {**FACT_SALES.columns, **_ARRIVAL_FIELDS}

UNDATED_SALES = Table("undated_sales", {**BRONZE_SALES.columns, "reason": "string"})
DAILY_REVENUE = Table(
    "daily_revenue",
    {
        "sale_date": "date",
        "channel": "string",
        "n_sales": "bigint",
        "quantity": "bigint",
        "net": MONEY_TOTAL,
        "profit": MONEY_TOTAL,
        "n_late": "bigint",
    },
)
# Per-batch deltas to the balance and alert count of each affected product.
BALANCES = Table(
    "balances", {"product_id": "bigint", "profit": MONEY_TOTAL, "n_alerts": "bigint"}
)
LOSS_ALERTS = Table(
    "loss_alerts",
    {
        "sale_id": "bigint",
        "product_id": "bigint",
        "alert_no": "bigint",
        "row_no": "bigint",
        "balance": MONEY_TOTAL,
    },
)


class SalesStream(StreamingJob):
    """Deduplicates sales, keeping the first valid record, and quarantines unparseable rows."""

    source = BRONZE_SALES
    order = "row_no"
    kept_columns: tuple[str, ...] = tuple(_STREAMED_FACT_FIELDS)

    def __init__(self, lake: Lake):
        super().__init__(lake)
        columns = {name: _STREAMED_FACT_FIELDS[name] for name in self.kept_columns}
        self.sales = BatchTable(lake, Table("sales", columns))
        self.sale_ids = KeyedLog(lake, self.sales, "sale_id")
        self.undated = BatchTable(lake, UNDATED_SALES)

    @abstractmethod
    def enrich(self, sales_df: DataFrame) -> DataFrame:
        """Add any missing `kept_columns` to the cleaned sales."""

    def follow_up(self, sales_df: DataFrame, batch_id: int) -> None:
        """Update downstream tables with the new sales in a micro-batch."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        cleaned_df = silver.clean_sales(batch_df, keep=tuple(_ARRIVAL_FIELDS))
        keys_df = batch_df.selectExpr("id AS sale_id")
        new_df = anti_join_keys(
            cleaned_df, self.sale_ids.read(batch_id, keys_df), "sale_id", keys_df
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.follow_up(
                self.sales.write(batch_id, self.enrich(new_df)), batch_id
            ),
            lambda: self.undated.write(batch_id, silver.undated_sales(batch_df)),
        )
        self.sale_ids.merge(batch_id)


class FactStream(SalesStream):
    """Maintains the gold fact table in `sales`. Customers and costs are static during a run."""

    def __init__(self, lake: Lake, customers: DataFrame, costs: DataFrame):
        super().__init__(lake)
        self.customers = customers
        self.costs = costs

    def enrich(self, sales_df: DataFrame) -> DataFrame:
        return gold.build_fact_sales(
            sales_df, self.customers, self.costs, keep=tuple(_ARRIVAL_FIELDS)
        )


class DailyRevenueStream(FactStream):
    """Maintains revenue per day and channel. Late sales update their original sale date."""

    kept_columns = (
        "sale_id",
        "sale_date",
        "channel",
        "quantity",
        "net",
        "profit",
        "received_at",
    )

    def __init__(self, lake: Lake, customers: DataFrame, costs: DataFrame):
        super().__init__(lake, customers, costs)
        self.days = BatchTable(lake, DAILY_REVENUE)

    def follow_up(self, sales_df: DataFrame, batch_id: int) -> None:
        late_flag = f"int({to_utc_date('received_at')} > sale_date)"
        increment_df = sales_df.withColumns(column_map(n_sales="1", n_late=late_flag))
        counts = {name: total(name) for name in ("n_sales", "quantity", "n_late")}
        daily_df = (
            union_all([self.days.batch(batch_id - 1), increment_df])
            .groupBy("sale_date", "channel")
            .agg(
                *aliased_columns(
                    **counts, net=money_total("net"), profit=money_total("profit")
                )
            )
        )
        self.days.write(batch_id, daily_df)

    def current(self) -> DataFrame:
        """Return the daily revenue table as of the last completed batch."""
        return self.days.batch(self.days.last_number())


class LossAlertStream(SalesStream):
    """Writes to `alerts` each sale that takes its product's cumulative profit below zero."""

    kept_columns = ("sale_id", "product_id", "row_no", "profit")

    def __init__(self, lake: Lake, costs: DataFrame):
        super().__init__(lake)
        self.costs = costs
        self.balances = BatchTable(lake, BALANCES)
        self.totals = KeyedLog(
            lake, self.balances, "product_id", sums=("profit", "n_alerts")
        )
        self.alerts = BatchTable(lake, LOSS_ALERTS)

    def enrich(self, sales_df: DataFrame) -> DataFrame:
        return gold.with_profit(sales_df, self.costs)

    def follow_up(self, sales_df: DataFrame, batch_id: int) -> None:
        sales_df = sales_df.dropna()
        keys_df = sales_df.select("product_id").distinct()
        opening_balances_df = lookup(
            self.totals.read(batch_id, keys_df), keys_df, "product_id", "left_semi"
        )
        with short_lived_scratch(sales_df.sparkSession):
            alerts_df = self.alerts.write(
                batch_id,
                _compute_loss_alerts(
                    _aggregate_by_product(opening_balances_df), sales_df
                ),
            )
        alert_counts_df = alerts_df.selectExpr("product_id", "1 AS n_alerts")
        self.balances.write(
            batch_id, _aggregate_by_product(union_all([sales_df, alert_counts_df]))
        )
        self.totals.merge(batch_id)


def _aggregate_by_product(df: DataFrame) -> DataFrame:
    sums = aliased_columns(profit=money_total("profit"), n_alerts=total("n_alerts"))
    return df.groupBy("product_id").agg(*sums)


def _compute_loss_alerts(
    opening_balances_df: DataFrame, sales_df: DataFrame
) -> DataFrame:
    """Return the sales that turn a product's balance negative, numbered per product.

    Balances and alert numbers both use `running_totals`, so a skewed product is split across tasks.
    """
    # An opening balance has a null row_no, so it sorts before its product's sales.
    entries_df = union_all([opening_balances_df, sales_df])
    balances_df = running_totals(
        entries_df, ["row_no"], by=["product_id"], balance="profit"
    )
    crossings_df = balances_df.filter(
        "sale_id IS NULL OR balance < 0 AND balance - profit >= 0"
    )
    alert_increment = "coalesce(n_alerts, 1)"
    numbered_df = running_totals(
        crossings_df, ["row_no"], by=["product_id"], alert_no=alert_increment
    )
    alerts_df = numbered_df.filter("sale_id IS NOT NULL")
    return alerts_df.withColumns(column_map(balance=to_money_total("balance")))
