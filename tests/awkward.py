"""Edge-case test data for the source tables. All values, including malformed text, are synthetic."""

import json
from datetime import timedelta
from decimal import Decimal
from random import Random

from tests.tables import NOON, PRODUCTS_HEADER, SALES_HEADER, history

NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
TILDE = "\N{COMBINING TILDE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"
NAN, INFINITY = float("nan"), float("inf")

IDS = [None, 0, -7, 9999, 2**63 - 1, -(2**63)]
QUANTITIES = [None, 0, -3, 2**31 - 1, -(2**31)]
TOTALS = [None, 0.0, -0.0, -50.0, 2.675, 1.005, 0.004, 0.01, NAN, INFINITY, 1e12, -1e15]
DATES = [
    None,
    "",
    "sem data",
    "2023-02-29",
    "29-02-2024",
    "0000-01-01",
    "01-01-0000",
    "2024/03/09",
    "2024-3-9",
    "9-3-2024",
    f"{NBSP}2024-03-09\n",
    "2024-03-09T10",
    "09-03-24",
    "2019-06-30",
    "+2024-03-09",
    "2024-13-01",
    "\N{FULLWIDTH DIGIT TWO}024-03-09",
]
PRICES = [
    None,
    "",
    "R$ ",
    "R$ 1.234,50",
    "1.890",
    f"R${NBSP}12,345",
    " R$1 234,5 ",
    "-0,005",
    "+7",
    "R$ 0",
    "1e3",
    "NaN",
    "1,2,3",
    "12 cada",
    "1000000000000",
    "999999999999.994",
    "0.01",
]
CATEGORIES = [
    None,
    "",
    " \t",
    "E L E T R Ô N I C O S",
    f"PR{NBSP}OP U",
    f"propulsa{TILDE}o",
    "Prop",
    "uso impróprio",
    "Encoragem",
    "ÂNCORAS",
    "P I N T U R A",
    "a b",
    "bombas d'água",
    "eletro ancor",
]
NAMES = [
    None,
    "",
    f"{EM_SPACE}ana  MARIA\t",
    "joão d'ÁGUA-viva",
    f"jose{ACUTE}lia 2x",
    "x" * 200,
]
LOCATIONS = [
    None,
    "",
    " , ",
    "sc",
    "SC - Vila-Mirim",
    "Vila -SC",
    "SP/SC",
    f"Porto{NBSP}-\tba",
    "a - - SP",
    "Enseada (Sul) , BA",
    "Vila|SC|Norte",
    "- SC",
    "Vila;SC",
    "Vila/ZZ",
    "Vila , - PA",
]
EMAILS = [
    None,
    "",
    "a#b.example",
    " a@b.example\n",
    "a@b",
    "a@.example",
    "a@b.",
    "@b.example",
    "a@..b",
    "a@b@c.example",
    f"a{NBSP}b@c.example",
]
PRICE_DATES = [
    None,
    "a definir",
    "31/02/2023",
    " 01/01/2023",
    "1/1/2023",
    "2023-01-01",
    "1/1/0000",
]
USD_PRICES = [None, NAN, -INFINITY, 0.0, -1.0, 1.005, 3e11, 1e13]
CHANNELS = [
    None,
    "",
    "-",
    "E-commerce",
    "LOJA FÍSICA ",
    f"Loja Fi{ACUTE}sica",
    "Salão",
    "tele 2",
]
STATUSES = [None, "", NBSP, " Concluida\t", "CANCELADA", "pendente"]
ERP_STATES = [None, "", "sc", f" SA{TILDE}O PAULO", "para", "Atlântida"]
ERP_MONEY = [
    None,
    Decimal(0),
    Decimal("-4.05"),
    Decimal("0.01"),
    Decimal("9999999999.99"),
]
DISCOUNTS = [Decimal(100), Decimal("-5.5"), Decimal("999.99"), Decimal("33.33")]
CSV_FIELDS = [
    "",
    '""',
    '"5"',
    "dois",
    " 1",
    "1.",
    "-0",
    "1e2",
    "9" * 20,
    'a"b',
    '"a""b,c"',
    "1,2",
]
JSON_VALUES = [None, "7", 7.0, True, [], {}, 2**63, "", 'a"\\\n']


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every source table.

    Sales are skewed: a third share one customer, and a third share one product.
    """
    generator = _EdgeCaseGenerator(seed)
    return {
        "bronze_sales": [
            (3 * n, *generator.sale(1500), generator.moment()) for n in range(1500)
        ],
        "bronze_products": [(-n, *generator.product()) for n in range(90)],
        "bronze_customers": [(n, *generator.customer()) for n in range(150)],
        "bronze_costs": [(n, *generator.cost()) for n in range(60)]
        + [(-1, *generator.long_cost())],
        "landing_files": [generator.file(7 * n - 20) for n in range(120)],
        "erp_order_lines": generator.with_repeats(
            [generator.order_line() for _ in range(600)]
        ),
        "erp_products": generator.with_repeats(
            [generator.erp_product(n) for n in range(25)]
        ),
        "erp_customers": generator.with_repeats(
            [generator.erp_customer(n) for n in range(40)]
        ),
        "erp_imports": generator.with_repeats(
            [generator.shipment(n) for n in range(60)]
        ),
        "erp_purchase_orders": [generator.purchase_order(n) for n in range(90)],
        "erp_lead_times": [generator.quote(n) for n in range(30)],
    }


class _EdgeCaseGenerator(Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def hot(self, max_id):
        return 1 if self.random() < 1 / 3 else self.randint(1, max_id)

    def with_repeats(self, rows):
        return rows + self.sample(rows, len(rows) // 5)

    def moment(self):
        return NOON - timedelta(hours=self.randint(0, 20_000))

    def date(self):
        return self.mostly(
            self.moment().strftime(self.choice(["%Y-%m-%d", "%d-%m-%Y"])), DATES
        )

    def money(self):
        return self.mostly(Decimal(self.randint(1, 50_000)) / 100, ERP_MONEY)

    def sale(self, max_id):
        return (
            self.mostly(self.randint(1, max_id), IDS[1:], 0.03),
            self.mostly(self.hot(90), IDS, 0.08),
            self.mostly(self.hot(self.choice([4, 40])), IDS, 0.08),
            self.mostly(self.randint(1, 5), QUANTITIES),
            self.mostly(self.randint(1, 90_000) / 100, TOTALS),
            self.date(),
        )

    def product(self):
        category = self.mostly(
            self.choice(["Eletrônicos", "propulsão"]), CATEGORIES, 0.6
        )
        return (self.choice(NAMES), self.choice(PRICES), self.randint(0, 45), category)

    def customer(self):
        code = self.mostly(self.randint(1, 100), IDS[1:])
        return (self.choice(NAMES), self.choice(LOCATIONS), code, self.choice(EMAILS))

    def cost(self, edge_case_prices=tuple(USD_PRICES)):
        entries = [
            self.mostly(
                {
                    "start_date": self.mostly(
                        f"01/{self.randint(1, 9):02}/2023", PRICE_DATES
                    ),
                    "usd_price": self.mostly(
                        self.randint(1, 6000) / 100, edge_case_prices
                    ),
                },
                [None],
            )
            for _ in range(self.randint(0, 6))
        ]
        return (self.randint(1, 45), "Peça", None, self.mostly(entries, [None], 0.05))

    def long_cost(self):
        days = [self.moment() - timedelta(days=200) for _ in range(150)]
        prices = history(
            *((f"{day:%d/%m/%Y}", self.randint(1, 6000) / 100) for day in days)
        )
        return (
            1,
            None,
            None,
            [entry for entry in prices if "/07/" not in entry["start_date"]],
        )

    def file(self, file_id):
        dataset = self.choice(["sales", "sales", "products", "customers", "costs"])
        if dataset == "sales":
            content = self.csv(SALES_HEADER, lambda: self.sale(2500))
        elif dataset == "products":
            content = self.csv(PRODUCTS_HEADER, self.product)
        elif dataset == "customers":
            content = self.json(
                ["full_name", "location", "code", "email"], self.customer
            )
        else:
            field_names = ["product_id", "product_name", "category", "historic_data"]
            content = self.json(
                field_names, lambda: self.cost([*JSON_VALUES, 1e13, 12])
            )
        malformed = [
            None,
            "",
            content[:-9],
            content + "]",
            content.replace(",", ";"),
            BOM + content,
        ]
        dataset = self.mostly(dataset, ["Sales", "stock"], 0.04)
        return (
            file_id,
            dataset,
            f"file_{file_id}",
            self.moment(),
            self.mostly(content, malformed),
        )

    def csv(self, header, make_record):
        def format_field(value):
            text = "" if value is None else str(value).replace("\n", "")
            return self.mostly(f'"{text}"' if "," in text else text, CSV_FIELDS, 0.04)

        lines = [
            ",".join(map(format_field, make_record()))
            for _ in range(self.randint(0, 20))
        ]
        line_end = self.choice(["\n", "\r\n"])
        return line_end.join(
            [header, *(self.mostly(line, ["", " "]) for line in lines)]
        )

    def json(self, field_names, make_record):
        def make_element():
            fields = [
                (n, self.mostly(v, JSON_VALUES, 0.08))
                for n, v in zip(field_names, make_record())
            ]
            sampled_fields = self.sample([*fields, ("Code", 1)], self.choice([4, 5, 5]))
            return self.mostly(dict(sampled_fields), JSON_VALUES, 0.08)

        document = self.mostly(
            [make_element() for _ in range(self.randint(0, 8))], [make_element()]
        )
        return json.dumps(
            document, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )

    def order_line(self):
        return (
            f"V{self.hot(200)}",
            self.date(),
            self.mostly(f"C{self.hot(45)}", [None, "c1", "C1 "]),
            self.mostly(f"P{self.hot(28)}", [None, "", "Ω"]),
            self.mostly(self.randint(1, 9), QUANTITIES),
            self.money(),
            self.mostly(None, DISCOUNTS, 0.4),
            self.mostly(
                self.choice(["ecommerce", "loja_fisica", "representante"]),
                CHANNELS,
                0.3,
            ),
            self.mostly(self.mostly("concluida", ["cancelada", "devolvida"]), STATUSES),
        )

    def erp_product(self, index):
        category = self.choice([None, "Energia", " Energia\t", "energia", "Casco"])
        stock = self.mostly(self.randint(0, 40), [None, -5])
        sku = self.choice([None, "A", "a", "B"])
        attributes = (f"P{index}", self.choice(NAMES), category, self.choice(NAMES))
        return (
            *attributes,
            self.money(),
            self.money(),
            stock,
            "Fábrica",
            sku,
            NAN,
            "un",
        )

    def erp_customer(self, index):
        contact = (self.choice(NAMES), self.choice(EMAILS), self.choice(NAMES))
        segment = self.choice([None, "regata", "passeio"])
        return (
            f"C{index}",
            *contact,
            self.choice(ERP_STATES),
            self.date(),
            segment,
            None,
        )

    def shipment(self, index):
        exchange_rate = self.mostly(Decimal("5.4321"), [None, Decimal("9999.9999")])
        import_date = self.mostly("2024-01-05", DATES, 0.5)
        amounts = [self.money() for _ in range(4)]
        product_id = self.mostly(f"P{self.hot(28)}", [None])
        return (
            f"I{index}",
            product_id,
            import_date,
            *amounts,
            exchange_rate,
            self.money(),
            "Algures",
            None,
        )

    def purchase_order(self, index):
        order_date = self.moment().date()
        dates = (order_date, order_date + timedelta(days=self.randint(-5, 60)))
        product_id = self.mostly(f"P{self.hot(28)}", [None])
        nullable_dates = (self.mostly(day, [None]) for day in dates)
        return (
            index,
            product_id,
            self.mostly(10, QUANTITIES),
            *nullable_dates,
            self.money(),
        )

    def quote(self, index):
        lead_time_days = self.mostly(self.randint(5, 40), QUANTITIES)
        return (index, self.mostly(f"P{self.hot(40)}", [None]), lead_time_days)
