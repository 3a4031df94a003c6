"""Unit tests for the cleaning rules. All names, addresses and malformed strings are synthetic."""

from decimal import Decimal

import pytest

from chandlery.functions import cleaning, dates, literal, money, quoted, text
from chandlery.layers import silver
from chandlery.sources.tables import COST_FIELDS
from tests.awkward import ACUTE, EM_SPACE, INFINITY, NAN, NBSP, TILDE
from tests.tables import frame, history


@pytest.fixture
def check(spark):
    """Assert that a SQL expression on column `x` maps each input to its expected value."""

    def assert_expression(expression, cases, data_type="string"):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        input_df = frame(spark, [(value,) for value, _ in cases], f"x {data_type}")
        results = [row[0] for row in input_df.selectExpr(expression).collect()]
        assert [(value, actual) for (value, _), actual in zip(cases, results)] == cases

    return assert_expression


def test_parses_sale_dates_in_iso_and_day_first_formats(check):
    valid = ["2024-03-09", "09-03-2024", "2024-3-9", "9-03-2024", f"\t2024-03-9{NBSP}"]
    invalid = [
        None,
        "",
        "2023-02-29",
        "31-04-2024",
        "0000-03-09",
        "09-03-0000",
        "09-03-24",
        "2024-03",
        "2024/03/09",
        "2024-03-09 10:00",
        "2024-03-9T",
        "12024-03-09",
        "2024- 3-09",
    ]
    boundary_cases = {
        "1-1-0001": "0001-01-01",
        "1582-10-10": "1582-10-10",
        "31-12-9999": "9999-12-31",
    }
    cases = dict.fromkeys(valid, "2024-03-09") | dict.fromkeys(invalid) | boundary_cases
    check(f"string({dates.parse_sale_date('x')})", cases)


def test_rejects_price_dates_with_surrounding_whitespace(check):
    cases = dict.fromkeys(["01/02/2023", "1/2/2023"], "2023-02-01")
    cases |= dict.fromkeys(
        [None, " 01/02/2023", "01/02/2023\n", "30/02/2023", "01/02/23"]
    )
    check(f"string({dates.parse_price_date('x')})", cases)


def test_parses_prices_with_decimal_comma_or_point(check):
    valid = {
        "R$ 41.250,75": "41250.75",
        "R$ 2300.00": "2300.00",
        "1.890": "1.89",
        f"R${NBSP}1 234,5": "1234.50",
        "-0,005": "-0.01",
        "+7": "7",
    }
    invalid = [
        None,
        "",
        "R$",
        "1e3",
        "NaN",
        "1,2,3",
        "12 cada",
        f"1{NBSP}234",
        "1000000000000",
    ]
    cases = {raw: Decimal(amount) for raw, amount in valid.items()} | dict.fromkeys(
        invalid
    )
    check(cleaning.parse_price("x"), cases)


def test_normalizes_category_spellings(check):
    check(
        cleaning.normalize_category("x"),
        {
            " EL ET RÔ NI CO S\t": "Eletrônicos",
            "eletro-âncora": "Eletrônicos",
            f"PROPULSA{TILDE}O": "Propulsão",
            f"pro{ACUTE}p.": "Propulsão",
            "Âncoras": "Ancoragem",
            "encoramento": "Ancoragem",
            "uso impróprio": "Uso Impróprio",
            "P I N T U R A": "Pintura",
            "tv hd": "Tv Hd",
            NBSP: "",
            None: "Outros",
        },
    )


def test_splits_location_into_city_and_state(check):
    city, state = cleaning.split_location("x", "array('SC', 'BA')")
    check(
        f"array({city}, {state})",
        {
            "Enseada (Sul) , BA": ["Enseada (Sul)", "BA"],
            "sc/Vila-Mirim": ["Vila-Mirim", "SC"],
            f"BA{NBSP}-\tPorto | Centro": ["Porto, Centro", "BA"],
            "SC - - BA": ["Desconhecida", "BA"],
            "Vila -SC": ["Vila -SC", "NA"],
            " - SC": ["- SC", "NA"],
            " ,/ ": ["Desconhecida", "NA"],
            None: ["Desconhecida", "NA"],
        },
    )


def test_validates_email_addresses(check):
    valid = ["a@b.example", f"{EM_SPACE}a.b@c.d.example\n", "a@..b", "a@b.c."]
    invalid = [
        None,
        "",
        "a#b.example",
        "a@b",
        "a@.example",
        "a@b. ",
        "a@b@c.example",
        "a b@c.d",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(cleaning.is_valid_email("x"), cases)


def test_title_case_matches_python_str_title(check):
    names = [
        "ana  MARIA",
        "joão d'ÁGUA-viva",
        "ÉRICA\tçá",
        "x2y",
        f"jose{ACUTE}lia",
        "ΟΔΟΣ ας",
        "",
    ]
    check(text.title_case("x"), {name: name.title() for name in names} | {None: None})


def test_cleans_long_strings_without_truncation(check):
    long_email = "a@" + "." * 100_000
    long_prefix = "x " * 100_000
    check(
        cleaning.is_valid_email("x"), {long_email + "b": True, long_email + "@": False}
    )
    check(cleaning.normalize_category("x"), {long_prefix + "e l e t r": "Eletrônicos"})
    _, state = cleaning.split_location("x", "array('SC')")
    check(state, {"Vila" + " " * 1_000_000 + "Nova - SC": "SC"})


def test_normalizes_channels_and_statuses(check):
    channels = {
        " E-commerce": "ecommerce",
        "LOJA FÍSICA": "loja_fisica",
        "Salão": "salao",
    }
    check(cleaning.normalize_channel("x"), channels | dict.fromkeys([None, "", "- 2"]))
    check(
        cleaning.normalize_status("x"),
        {" Concluida\t": "concluida", "PENDENTE": "pendente"},
    )


def test_selects_latest_valid_price(check):
    cases = [
        (history(("02/01/2024", 2.0), ("01/02/2023", 1.0)), Decimal(2)),
        (history(("01/01/2024", 2.0), ("1/1/2024", 1.005)), Decimal("1.01")),
        (
            history(("01/01/2020", 0.0), ("a definir", 5.0), ("01/01/2024", NAN)),
            Decimal(0),
        ),
        ([*history((None, 3.0), ("31/02/2024", -4.0)), None], Decimal(-4)),
        (history(("01/01/2023", 1.0), ("01/01/2024", 1e13)), None),
        ([], None),
        (None, None),
    ]
    check(silver.latest_usd_price("x"), cases, COST_FIELDS["historic_data"])


def test_rounds_doubles_to_cents_using_decimal_representation(check):
    cases = {
        2.675: Decimal("2.68"),
        -1.005: Decimal("-1.01"),
        0.1 + 0.2: Decimal("0.30"),
    }
    check(
        money.to_money("x"),
        cases | dict.fromkeys([NAN, INFINITY, 1e12, None]),
        "double",
    )


def test_margins_are_exact_near_rounding_boundary(check):
    just_below_half = [Decimal("49999999999.99"), Decimal("999999999999800.01")]
    total_margin_cases = [
        (just_below_half, Decimal("0.00")),
        ([Decimal(-1), Decimal(20_000)], Decimal("-0.01")),
    ]
    check(
        money.total_margin_pct("x[0]", "x[1]"),
        total_margin_cases,
        "array<decimal(24,2)>",
    )
    margin_cases = [
        ([Decimal("49999999.99"), Decimal("999999999800.01")], Decimal("0.00")),
        ([Decimal("49999999.99"), Decimal("999999999800.00")], Decimal("0.01")),
        ([Decimal("999999999999.99"), Decimal("0.01")], None),
        ([Decimal(1), Decimal(0)], None),
    ]
    check(money.margin_pct("x[0]", "x[1]"), margin_cases, "array<decimal(14,2)>")


def test_literals_and_identifiers_round_trip_through_sql(spark):
    values = [
        "it's a \\' test",
        "${spark.app.name}",
        "",
        True,
        -(2**63),
        1e-9,
        Decimal("5.1"),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).selectExpr(f"id AS {quoted('a `b` c')}").columns == [
        "a `b` c"
    ]
