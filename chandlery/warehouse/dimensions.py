"""Transformations that build the four warehouse dimensions."""

from pyspark.sql import DataFrame

from chandlery.functions import cleaning, dates, aliased_columns
from chandlery.functions.money import margin_pct
from chandlery.functions.text import fold_case_and_accents, trim
from chandlery.operators.ranking import with_global_rank
from chandlery.operators.reshape import constant_rows, union_all
from chandlery.sources.scratch import materialize

# Seed values for a new warehouse.
DEFAULT_YEARS = (2023, 2024)
DEFAULT_CHANNEL_IDS = {cleaning.STORE: 1, cleaning.ONLINE: 2}


def build_date_dimension(order_lines_df: DataFrame) -> DataFrame:
    """Return one row per day of the default years and of each year with a valid order date."""
    default_years_df = constant_rows(
        order_lines_df.sparkSession, ({"year": year} for year in DEFAULT_YEARS)
    )
    order_year = f"year({dates.parse_sale_date('data_venda')})"
    years_df = default_years_df.union(
        order_lines_df.select("data_venda").distinct().selectExpr(order_year)
    ).distinct()
    days_expr = (
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS day"
    )
    return years_df.selectExpr(days_expr).selectExpr(
        f"{dates.date_key('day')} AS date_key",
        "day AS calendar_date",
        "year(day) AS year",
        "if(month(day) <= 6, 1, 2) AS half",
        "quarter(day) AS quarter",
        "month(day) AS month",
        f"{dates.month_name('day')} AS month_name",
        # The number of Mondays in the year to date, not the ISO week number.
        "int((dayofyear(day) + 6 - weekday(day)) DIV 7) AS week_of_year",
        "dayofmonth(day) AS day_of_month",
        "weekday(day) AS weekday",
        f"{dates.weekday_name('day')} AS weekday_name",
        "weekday(day) >= 5 AS weekend",
        f"{dates.is_high_season('month(day)')} AS high_season",
    )


def find_new_channels(order_lines_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the default and order-line channels that are missing from the existing dimension.

    Default channels have fixed ids. The others get sequential ids after the current maximum.
    """
    default_rows = (
        {"channel": name, "channel_id": channel_id}
        for name, channel_id in DEFAULT_CHANNEL_IDS.items()
    )
    raw_channels_df = order_lines_df.select("canal_venda").distinct()
    candidate_dfs = [
        existing_df.selectExpr("channel", "channel_id", "true AS known"),
        constant_rows(order_lines_df.sparkSession, default_rows),
        raw_channels_df.selectExpr(
            f"{cleaning.normalize_channel('canal_venda')} AS channel"
        ),
    ]
    channels_df = materialize(
        union_all(candidate_dfs)
        .groupBy("channel")
        .agg(
            *aliased_columns(
                id="max(channel_id)", known="max(known)", mentions="count(channel)"
            )
        )
        # Filter on the count, not the name: predicate pushdown would normalize every order line.
        .filter("mentions > 0")
    )
    return (
        with_global_rank(channels_df.filter("known IS NULL"), ["id", "channel"])
        .withColumn("highest", channels_df.selectExpr("max(id)").scalar())
        .selectExpr(
            "channel",
            "coalesce(id, int(highest + rank)) AS channel_id",
            "id IS NOT NULL AS preset",
        )
    )


def customers(customers_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Return one row per customer. States match by code or name, ignoring case and accents."""
    state_lookup_df = (
        states_df.coalesce(1)
        .selectExpr(
            "uf",
            f"explode(array({fold_case_and_accents('uf')}, {fold_case_and_accents('state_name')})) AS spelling",
        )
        .groupBy("spelling")
        .agg(*aliased_columns(uf="min(uf)"))
        .selectExpr("map_from_entries(collect_list((spelling, uf)))")
    )
    return (
        customers_df.dropDuplicates(["id_cliente"])
        .withColumn("codes", state_lookup_df.scalar())
        .selectExpr(
            "id_cliente AS customer_id",
            f"{cleaning.normalize_person_name('nome_completo')} AS full_name",
            "email",
            f"{cleaning.is_valid_email('email')} AS email_valid",
            f"{trim('cidade')} AS city",
            f"try_element_at(codes, {fold_case_and_accents(trim('estado'))}) AS state",
            "segmento_cliente AS segment",
            "canal_aquisicao AS acquisition_channel",
            f"{dates.parse_sale_date('data_cadastro')} AS registered_on",
            "true AS active",
        )
    )


def products(products_df: DataFrame) -> DataFrame:
    """Return one row per product, with its stock and its margin at list price."""
    return products_df.dropDuplicates(["id_produto"]).selectExpr(
        "id_produto AS product_id",
        "sku",
        f"{trim('nome_produto')} AS product_name",
        f"{trim('categoria')} AS category",
        f"{trim('subcategoria')} AS subcategory",
        "preco_custo AS unit_cost",
        "preco_venda AS list_price",
        f"{margin_pct('preco_venda - preco_custo', 'preco_venda')} AS unit_margin_pct",
        "coalesce(estoque_atual, 0) AS stock",
        "fornecedor AS supplier",
        "unidade AS unit",
        "true AS active",
    )
