"""Exact descriptive statistics and histograms for tables of any size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions import column_map, literal, aliased_columns, over, quoted
from chandlery.functions.cleaning import is_finite
from chandlery.functions.money import to_money
from chandlery.operators.ranking import running_totals
from chandlery.operators.reshape import explode_variants, union_all

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTIC_NAMES = ("mean", "std", "minimum", *QUARTILES, "maximum")

# Log-scale bands per factor of e: each is 1.6% wide, and fewer than 100,000 cover all doubles.
_BAND_DENSITY = 64


def describe(*tables: DataFrame) -> DataFrame:
    """Return one row of statistics per column (`measure`) that has at least one finite value.

    Column names must be unique across the tables. The statistics are `n`, `mean`, `std` (sample
    standard deviation), `minimum`, `maximum` and the exact, linearly interpolated quartiles.

    Spark's exact `percentile` holds all values of a column in one task. Instead, a first pass
    counts values in narrow bands to locate each quartile, and a second pass sorts only the values
    in those bands.
    """
    positions = {name: f"{literal(q)} * (n - 1)" for name, q in QUARTILES.items()}
    contains_quartile = " OR ".join(
        f"ceil({position}) >= below AND floor({position}) < below + in_band"
        for position in positions.values()
    )
    values = union_all(map(_assign_value_bands, tables))
    # Safe to broadcast: at most two bands remain per quartile and measure.
    quartile_bands = F.broadcast(_summarise_bands(values).filter(contains_quartile))
    summary_columns = ["measure", "n", "mean", "std", "minimum", "maximum"]
    value_counts = (
        values.join(quartile_bands, ["measure", "band"])
        .groupBy(*summary_columns, "band", "below", "value")
        .count()
    )
    cumulative_counts = running_totals(
        value_counts, ["value"], by=["measure", "band"], reached="count"
    )
    quartiles = {name: _interpolate(position) for name, position in positions.items()}
    return cumulative_counts.groupBy(*summary_columns).agg(
        *aliased_columns(**quartiles)
    )


def _assign_value_bands(table: DataFrame) -> DataFrame:
    measures = (
        {"measure": literal(name), "value": f"double({quoted(name)})"}
        for name in table.columns
    )
    # `coalesce` makes the band non-nullable, so Spark doesn't recompute it for a join's null check.
    band_expr = f"coalesce(floor(signum(value) * log1p(abs(value)) * {_BAND_DENSITY}), 0) AS band"
    return (
        table.selectExpr(explode_variants(measures))
        .filter(is_finite("value"))
        .selectExpr("*", band_expr)
    )


def _summarise_bands(values: DataFrame) -> DataFrame:
    """Return each band's count, the count `below` it, and its measure's overall statistics."""
    bands = values.groupBy("measure", "band").agg(
        *aliased_columns(
            in_band="count(*)",
            band_sum="sum(value)",
            band_variance="var_pop(value)",
            lowest="min(value)",
            highest="max(value)",
        )
    )
    measure_window = over(["measure"])
    sum_of_squares = f"sum(in_band * (band_variance + pow(band_sum / in_band - mean, 2))) {measure_window}"
    return bands.withColumns(
        column_map(
            below=f"sum(in_band) {over(['measure'], 'band')} - in_band",
            n=f"sum(in_band) {measure_window}",
            mean=f"sum(band_sum) {measure_window} / sum(in_band) {measure_window}",
            minimum=f"min(lowest) {measure_window}",
            maximum=f"max(highest) {measure_window}",
        )
    ).selectExpr("*", f"sqrt(try_divide({sum_of_squares}, n - 1)) AS std")


def _interpolate(position: str) -> str:
    lower = f"min(if(below + reached > floor({position}), value, NULL))"
    upper = f"min(if(below + reached > ceil({position}), value, NULL))"
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"


def histograms(table: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute equal-width histograms; `bins` maps each column name to its number of bins.

    Values are converted to whole cents and binned with integer arithmetic to avoid floating-point
    errors at bin edges. Each bin includes its lower edge, and the last also includes its upper
    edge. Empty bins are included in the output.
    """
    if not bins or min(bins.values()) < 1:
        raise ValueError("name at least one column, each with at least one bin")
    measures = (
        {
            "measure": literal(name),
            "bins": literal(n_bins),
            "cents": f"bigint({to_money(quoted(name))} * 100)",
        }
        for name, n_bins in bins.items()
    )
    values = table.selectExpr(explode_variants(measures)).filter("cents IS NOT NULL")
    padding = "if(min(cents) = max(cents), 50, 0)"
    ranges = values.groupBy("measure", "bins").agg(
        *aliased_columns(
            low=f"min(cents) - {padding}",
            span=f"max(cents) - min(cents) + 2 * {padding}",
        )
    )
    counts = (
        # Safe to broadcast: there is one range per column.
        values.join(F.broadcast(ranges), ["measure", "bins"])
        .groupBy(
            "measure",
            *aliased_columns(bin="int(least((cents - low) * bins DIV span + 1, bins))"),
        )
        .count()
    )
    return (
        ranges.selectExpr("*", "explode(sequence(1, bins)) AS bin")
        .join(counts, ["measure", "bin"], "left")
        .selectExpr(
            "measure",
            "bin",
            "(low * bins + span * (bin - 1)) / (bins * 100) AS lower_edge",
            "(low * bins + span * bin) / (bins * 100) AS upper_edge",
            "coalesce(count, 0) AS n_rows",
        )
    )
