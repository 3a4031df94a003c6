"""Look up rows in a stored sales fact table by date range, customer, product or order.

Every filter applies to a stored column in its native type, so that predicate pushdown can use the
partitions, footer statistics and bloom filters described in `sources.layout`.
"""

import calendar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from chandlery.functions import dates, literal, aliased_columns
from chandlery.layers.tables import FACT_SALES
from chandlery.operators.reshape import explode_variants, sized_for
from chandlery.sources.lake import Lake
from chandlery.warehouse.tables import FACT_LINES


@dataclass(frozen=True)
class Sought:
    """Lookup filters, combined with AND. Date bounds are inclusive and IDs are strings."""

    first_day: date | None = None
    last_day: date | None = None
    customer: str | None = None
    product: str | None = None
    order: str | None = None
    channel: str | None = None
    status: str | None = None

    @classmethod
    def one(cls, lookup_type: str, value: str) -> "Sought":
        """Build a filter for one `customer`, `product`, `order` or `month` (e.g. `2024-03`)."""
        if lookup_type != "month":
            return cls(**{lookup_type: value})
        start = date.fromisoformat(f"{value}-01")
        return cls(
            start, start.replace(day=calendar.monthrange(start.year, start.month)[1])
        )


@dataclass(frozen=True)
class StoredFact:
    """A gold or warehouse fact table's `rows`, with the names of its `order` and `day` columns."""

    rows: DataFrame
    order: str
    day: str

    @classmethod
    def gold(cls, lake: Lake) -> "StoredFact":
        """Read the gold sales fact table, treating each sale as an order."""
        return cls(lake.read(FACT_SALES), "sale_id", "sale_date")

    @classmethod
    def warehouse(cls, lake: Lake) -> "StoredFact":
        """Read the warehouse order-line fact table, including all statuses."""
        return cls(lake.read(FACT_LINES), "order_id", "date_key")

    def find(self, filters: Sought) -> DataFrame:
        """Return matching rows in a schema common to both fact tables. IDs must match exactly."""
        dtypes = dict(self.rows.dtypes)
        predicates = ["true"]
        for operator, day in ((">=", filters.first_day), ("<=", filters.last_day)):
            if day is not None:
                month_key = 100 * day.year + day.month
                bound = (
                    f"DATE '{day}'"
                    if dtypes[self.day] == "date"
                    else 100 * month_key + day.day
                )
                predicates += [f"100 * year + month {operator} {month_key}"]
                predicates += [f"{self.day} {operator} {bound}"]
        for field, column in {
            **self._ids,
            "channel": "channel",
            "status": "status",
        }.items():
            if (value := getattr(filters, field)) is not None:
                # The first predicate is pushed down; the second distinguishes 7 from 007.
                predicates += [
                    f"{column} = try_cast({literal(value)} AS {dtypes[column]})"
                ]
                predicates += [f"string({column}) = {literal(value)}"]
        return self.rows.filter(" AND ".join(predicates)).selectExpr(
            f"string({self.order}) AS order_id",
            f"{self._date} AS sale_date",
            "string(customer_id) AS customer_id",
            "string(product_id) AS product_id",
            *("channel", "status", "quantity", "net", "profit"),
        )

    def extremes(self) -> list[tuple[str, str, str]]:
        """Return each lookup type with its most frequent and least frequent value.

        These are the most and least expensive lookups of that type. Ties go to the smaller string.
        """
        key_exprs = {"month": dates.year_month(self._date), **self._ids}
        variants = (
            {"kind": literal(lookup_type), "value": f"string({sql})"}
            for lookup_type, sql in key_exprs.items()
        )
        counts_df = (
            self.rows.selectExpr(explode_variants(variants))
            .dropna()
            .groupBy("kind", "value")
            .count()
        )
        agg_columns = aliased_columns(
            most="min(struct(-count, value)).value",
            fewest="min(struct(count, value)).value",
        )
        with sized_for(self.rows.sparkSession, len(key_exprs) * self.rows.count()):
            return [
                tuple(row)
                for row in counts_df.groupBy("kind").agg(*agg_columns).collect()
            ]

    @property
    def _ids(self) -> dict[str, str]:
        return {"customer": "customer_id", "product": "product_id", "order": self.order}

    @property
    def _date(self) -> str:
        is_date = dict(self.rows.dtypes)[self.day] == "date"
        return self.day if is_date else dates.date_from_key(self.day)
