"""Compare basket algorithms with brute force, using low limits to exercise every code path."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations
from random import Random

import numpy as np
import pyarrow.compute as pc
import pytest

from chandlery.recommend import jobs
from chandlery.recommend.kits import find_frequent_itemsets
from chandlery.recommend.related import related_products, related_products_for
from chandlery.recommend.similar import NeighbourSearch
from tests.compare import assert_tables_equal, collect_sorted_rows, run_reference_query
from tests.tables import frame, sales


def make_baskets():
    """Return purchase counts by customer and product.

    Includes small, duplicate and large baskets, plus one that contains every product.
    """
    random = Random(5)
    weights = [1 / (1 + product) for product in range(40)]
    baskets = [
        set(random.choices(range(40), weights, k=random.randint(1, 9)))
        for _ in range(120)
    ]
    baskets += [{0, 1, 2, 3, 30}] * 9 + [
        set(random.sample(range(30), 20)) for _ in range(4)
    ]
    baskets.append(set(range(-5, 45)))
    return {
        customer: {product: random.randint(1, 3) for product in basket}
        for customer, basket in enumerate(baskets, -3)
    }


BASKETS = make_baskets()


@pytest.fixture
def purchases(spark):
    rows = [
        (customer, *item)
        for customer, basket in BASKETS.items()
        for item in basket.items()
    ]
    return frame(spark, rows, "customer_id bigint, product_id bigint, n_sales bigint")


def best(candidates, length):
    """Rank each key's candidates in ascending sort order and return the top `length` per key."""
    return [
        (key, rank, *candidate[1:])
        for key in sorted(candidates)
        for rank, candidate in enumerate(sorted(candidates[key])[:length], 1)
    ]


@pytest.mark.parametrize("length, min_customers", [(30, 1), (3, 4)])
def test_related_products_match_brute_force(purchases, length, min_customers):
    counts_by_pair = defaultdict(list)
    for basket in BASKETS.values():
        for product, other in permutations(basket, 2):
            counts_by_pair[product, other].append(basket[other])
    candidates = defaultdict(list)
    for (product, other), counts in counts_by_pair.items():
        if len(counts) >= min_customers:
            candidates[product].append((-len(counts), other, len(counts), sum(counts)))
    expected = best(candidates, length)
    assert (
        collect_sorted_rows(related_products(purchases, length, min_customers))
        == expected
    )
    single_product_df = related_products_for(purchases, 7, length, min_customers)
    assert collect_sorted_rows(single_product_df) == [
        row for row in expected if row[0] == 7
    ]
    assert related_products_for(purchases, 999).isEmpty()


def test_frequent_itemsets_match_brute_force(purchases):
    counts = Counter(
        itemset
        for basket in BASKETS.values()
        for size in (1, 2, 3, 4)
        for itemset in combinations(sorted(basket), size)
    )
    expected = sorted(
        (list(itemset), support) for itemset, support in counts.items() if support >= 6
    )
    assert (
        collect_sorted_rows(find_frequent_itemsets(purchases.drop("n_sales"), 6, 4))
        == expected
    )


@pytest.mark.parametrize(
    "search",
    [
        NeighbourSearch(),
        NeighbourSearch(rare_buyers=12, listed_products=4, array_products=7),
        NeighbourSearch(length=2, min_similarity=0.3, rare_buyers=0, array_products=25),
    ],
)
def test_neighbours_match_brute_force(purchases, search):
    candidates = defaultdict(list)
    for (customer, basket), (other, other_basket) in permutations(BASKETS.items(), 2):
        n_common = len(basket.keys() & other_basket.keys())
        n_union = len(basket.keys() | other_basket.keys())
        is_similar = Fraction(n_common, n_union) >= Fraction(str(search.min_similarity))
        if is_similar and min(len(basket), len(other_basket)) >= 3:
            candidates[customer].append(
                (-n_common / n_union, other, n_common, n_common / n_union)
            )
    neighbours_df = search.run(purchases.drop("n_sales"))
    columns = ("customer_id", "rank", "neighbour_id", "common_products", "similarity")
    assert collect_sorted_rows(neighbours_df, *columns) == best(
        candidates, search.length
    )


def test_neighbours_match_brute_force_when_all_products_are_popular(spark):
    random = Random(2)
    baskets = [random.sample(range(60), random.choice([6, 9, 10])) for _ in range(5000)]
    purchase_matrix = np.zeros((len(baskets), 60), np.float32)
    rows = [
        (customer, product)
        for customer, basket in enumerate(baskets)
        for product in basket
    ]
    purchase_matrix[tuple(zip(*rows))] = 1
    n_common = purchase_matrix @ purchase_matrix.T - np.diag(purchase_matrix.sum(1))
    similarity = n_common / (
        purchase_matrix.sum(1) + purchase_matrix.sum(1)[:, None] - n_common
    )
    candidates = defaultdict(list)
    for customer, other in np.argwhere(similarity >= 0.5).tolist():
        candidates[customer].append((-similarity[customer, other], other))
    neighbours_df = NeighbourSearch().run(
        frame(spark, rows, "customer_id bigint, product_id bigint")
    )
    assert (
        collect_sorted_rows(neighbours_df, "customer_id", "rank", "neighbour_id")
        == best(candidates, 5)
        != []
    )


def test_profile_recommendations_respect_length(spark, awkward):
    expected = run_reference_query("profile_recommendations", awkward).filter(
        pc.field("rank") <= 2
    )
    assert_tables_equal(
        jobs.profile_recommendations(spark, awkward, length=2), expected
    )


def test_product_family_thresholds_are_configurable(spark, make_source):
    purchase_pairs = [(1, 10), (1, 11), (2, 11), (2, 12), (3, 12), (4, 13)]
    rows = sales(
        *(
            (n, *purchase, 1, 1.0, "2024-01-01")
            for n, purchase in enumerate(purchase_pairs)
        )
    )
    source = make_source(bronze_sales=rows)

    def get_family_ids(min_overlap):
        families_df = jobs.product_families(
            spark, source, min_customers=1, min_overlap=min_overlap
        )
        return [
            family_id
            for _, family_id in collect_sorted_rows(
                families_df, "product_id", "family_id"
            )
        ]

    assert get_family_ids(1 / 3) == [10, 10, 10, 13]
    assert get_family_ids(0.34) == [10, 10, 12, 13]


def test_wide_cooccurrence_matrix_matches_long_format(spark, sample):
    matrix = jobs.cooccurrence_matrix(spark, sample, wide=True).collect()
    rows_by_product = {row.product_a: row for row in matrix}
    for cell in run_reference_query("cooccurrence_matrix", sample).to_pylist():
        assert (
            rows_by_product[cell["product_a"]][str(cell["product_b"])]
            == cell["common_customers"]
        )
