"""Row-level change data between two versions of the gold star schema."""

from pyspark.sql import DataFrame

from chandlery.functions import literal
from chandlery.functions.measures import only_if, zero_if_null
from chandlery.functions.money import to_money_total
from chandlery.layers.tables import STAR_PRIMARY_KEYS
from chandlery.operators.reshape import union_all
from chandlery.sources.lake import Lake
from chandlery.sources.slim import restore_derived_columns, drop_derived_columns
from chandlery.sources.tables import Table


def diff_star_schema(before: Lake, after: Lake) -> DataFrame:
    """Return each `inserted`, `updated` or `deleted` row, keyed by `table_name` and `record_id`.

    Updates list their `changed_columns`, using null-safe comparison. A sale's `profit_change`
    treats null profit as 0. Only a rebuild deletes rows. Files shared by both versions are skipped.
    """
    return union_all(
        _diff_table(table, key, before, after)
        for table, key in STAR_PRIMARY_KEYS.items()
    )


def _diff_table(table: Table, key: str, before: Lake, after: Lake) -> DataFrame:
    old = before.read_apart_from(after, table)
    new = after.read_apart_from(before, table)
    change_type = "if(old IS NULL, 'inserted', if(new IS NULL, 'deleted', 'updated'))"
    changed_name_exprs = (
        only_if(f"NOT old.{name} <=> new.{name}", literal(name))
        for name in table.columns
    )
    changed_columns = only_if(
        f"{change_type} = 'updated'", f"concat_ws(',', {', '.join(changed_name_exprs)})"
    )
    profit_change = f"{zero_if_null('new.profit')} - {zero_if_null('old.profit')}"
    return _find_changed_rows(table, key, old, new).selectExpr(
        f"{literal(table.name)} AS table_name",
        f"{key} AS record_id",
        f"{change_type} AS change",
        f"{changed_columns} AS changed_columns",
        f"{to_money_total(profit_change if 'profit' in table.columns else 'NULL')} AS profit_change",
    )


def _find_changed_rows(
    table: Table, key: str, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Return each key whose row changed, with the `old` and `new` rows as structs.

    Derived columns are dropped before the join and restored afterwards.
    """
    old = drop_derived_columns(old, table).selectExpr(
        key, f"struct(* EXCEPT ({key})) AS old"
    )
    new = drop_derived_columns(new, table).selectExpr(
        key, f"struct(* EXCEPT ({key})) AS new"
    )
    changed = old.join(new, key, "full").filter("NOT old <=> new")
    for side, other_side in (("old", "new"), ("new", "old")):
        full_row = only_if(f"{side} IS NOT NULL", f"struct({', '.join(table.columns)})")
        flattened = restore_derived_columns(changed.selectExpr("*", f"{side}.*"), table)
        changed = flattened.selectExpr(key, other_side, f"{full_row} AS {side}")
    return changed
