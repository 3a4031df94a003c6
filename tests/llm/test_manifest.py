"""Test Merkle manifests against a pure-Python reference. All rows, tampered or not, are synthetic."""

import hashlib
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from chandlery.llm import jobs
from chandlery.llm.manifest import (
    ManifestLayout,
    Manifest,
    build_manifest,
    root_from_proof,
    proof_digest,
)
from chandlery.sources.lake import Lake
from tests.compare import collect_sorted_rows
from tests.llm.samples import generate_text, add_conflicting_columns

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
INTERNAL_COLUMNS = (
    "shard digest position size proof root leaf serial place slot_0".split()
)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(nodes, fanout):
    """Return the Merkle root and each leaf's proof (the sibling hashes on its path to the root)."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_idx, proof in enumerate(proofs):
            group_idx, slot = divmod(leaf_idx // span, fanout)
            proof += groups[group_idx][:slot] + groups[group_idx][slot + 1 :]
        nodes, span = [digest(*group) for group in groups], span * fanout
    return nodes[0], proofs


def build_reference_manifest(rows, fanout):
    def sort_key(row):
        lang, doc_id = row[2], row[0]
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf(row),
        )

    shards = [
        list(shard)
        for _, shard in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    trees = [
        build_merkle_tree([leaf(row) for row in shard], fanout) for shard in shards
    ]
    root, shard_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return sorted(
        (leaf(row), digest(*leaf_proof, *shard_proof), subroot, root, str(row[0]))
        for shard, (subroot, leaf_proofs), shard_proof in zip(
            shards, trees, shard_proofs
        )
        for row, leaf_proof in zip(shard, leaf_proofs)
    )


def entries(proofs_df):
    columns = (
        "leaf",
        proof_digest("proof"),
        "subroot",
        "root",
        "nvl(string(doc_id), 'None')",
    )
    return collect_sorted_rows(proofs_df.selectExpr(*columns))


def table(spark, rows):
    conflicting_exprs = (f"'extra' AS {name}" for name in INTERNAL_COLUMNS)
    return add_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).selectExpr(
        "*", *conflicting_exprs
    )


def make_edge_case_rows():
    sizes = {
        "en": 130,
        "de": 64,
        "fr": 65,
        None: 9,
        "": 8,
        "Z": 1,
        "é": 2,
        "￿": 1,
        "😀": 3,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [
        (n * 37 % 283 - 99, f"s{n % 3}", lang, n, generate_text(4, n))
        for n, lang in enumerate(langs)
    ]
    rows += [
        (None, None, None, None, None),
        (None, "-", "en", -1, ""),
        (500, "", "en", 0, None),
    ]
    return [
        *rows,
        rows[0],
        rows[0],
        (*rows[1][:4], "same id"),
        (501, "s", "en", 1, "é " * 200_000),
    ]


@pytest.mark.parametrize("fanout", [8, 3])
def test_manifest_matches_reference_on_edge_cases(spark, configure, fanout):
    configure(
        {"spark.sql.adaptive.coalescePartitions.enabled": str(fanout == 3).lower()}
    )
    proofs_df = build_manifest(
        table(spark, make_edge_case_rows()), ManifestLayout(fanout=fanout)
    ).proofs()
    assert entries(proofs_df) == build_reference_manifest(make_edge_case_rows(), fanout)
    assert proofs_df.filter(
        f"NOT {root_from_proof('leaf', 'proof')} <=> root"
    ).isEmpty()


def test_job_matches_reference_on_sample(spark, sample, target):
    rows = pq.read_table(
        f"{sample}/documents.parquet", columns=list(ManifestLayout.fields)
    ).to_pylist()
    expected = build_reference_manifest([tuple(row.values()) for row in rows], 8)
    assert entries(jobs.dataset_manifest(spark, sample, target)) == expected
    assert (
        entries(jobs.verified_documents(spark, sample, target).filter("verified"))
        == expected
    )


def test_each_saved_version_preserves_layout_and_tree_height(spark, target):
    rows = [(n, "s", "en", 1, "Text") for n in range(5)]
    lake = Lake(spark, target)
    build_manifest(table(spark, rows), ManifestLayout(fanout=2)).save(lake)
    build_manifest(table(spark, [])).save(lake)
    assert Manifest.load(lake).root() is None
    assert entries(Manifest.load(lake.as_of(1)).proofs()) == build_reference_manifest(
        rows, 2
    )


def test_only_altered_and_missing_rows_fail_verification(spark):
    rows = [(n, "s", "en", 1, "Text") for n in (None, 1, 2, 3)] + [
        (3, "s", "en", 1, "Twin")
    ]
    tampered_rows = [
        (None, "s", "en", 1, "text"),
        rows[1],
        rows[3],
        (3, "s", "de", 1, "Twin"),
    ]
    tampered_rows.append((9, "s", "en", 1, "Added"))
    manifest = build_manifest(table(spark, rows))
    leaves = [*map(leaf, rows[:3]), *sorted(map(leaf, rows[3:]))]

    def recompute_root(old_row, new_row):
        return digest(
            *(
                leaf(new_row) if leaf_hash == leaf(old_row) else leaf_hash
                for leaf_hash in leaves
            )
        )

    assert manifest.root() == digest(*leaves)
    assert collect_sorted_rows(
        manifest.verify(table(spark, tampered_rows)),
        "doc_id",
        "verified",
        "folded_root",
    ) == [
        (None, False, recompute_root(rows[0], tampered_rows[0])),
        (1, True, manifest.root()),
        (2, False, None),
        (3, False, recompute_root(rows[4], tampered_rows[3])),
        (3, True, manifest.root()),
    ]
    assert collect_sorted_rows(
        manifest.unknown(table(spark, tampered_rows)), "doc_id"
    ) == [(None,), (3,), (9,)]


def test_proofs_for_selected_keys_match_full_manifest(spark):
    keys = [None, -99, -99, 7, 501, 9999]
    keys_df = add_conflicting_columns(
        spark.createDataFrame([(key,) for key in keys], "doc_id long")
    )
    proofs_df = build_manifest(table(spark, make_edge_case_rows())).proofs_of(keys_df)
    expected = [
        entry
        for entry in build_reference_manifest(make_edge_case_rows(), 8)
        if entry[4] in map(str, keys)
    ]
    assert entries(proofs_df) == expected and len(expected) == 7


def test_version_diff_matches_full_row_comparison(spark, target):
    old_rows = make_edge_case_rows()
    lake = Lake(spark, target)
    new_rows = [row for row in old_rows if row[2] != "Z" and row != old_rows[200]]
    new_rows[100] = (*new_rows[100][:4], "edited")
    new_rows[101] = (*new_rows[101][:2], "de", *new_rows[101][3:])
    new_rows += [
        old_rows[0],
        (None, "s", "pt", 0, ""),
        *((600 + n, "s", "en", 1, "x") for n in range(400)),
    ]
    manifests = [
        build_manifest(table(spark, rows)).save(lake) for rows in (old_rows, new_rows)
    ]
    assert len(manifests[0].levels) < len(manifests[1].levels)

    def count_difference_by_id(left, right):
        return Counter(row[0] for row in (Counter(left) - Counter(right)).elements())

    added = count_difference_by_id(new_rows, old_rows)
    removed = count_difference_by_id(old_rows, new_rows)
    change_types = {
        (True, False): "added",
        (False, True): "removed",
        (True, True): "altered",
    }
    expected = {
        (n, change_types[n in added, n in removed], added[n], removed[n])
        for n in added | removed
    }
    assert set(collect_sorted_rows(jobs.manifest_changes(spark, target))) == expected
    assert {change for _, change, *_ in expected} == set(change_types.values())
    with pytest.raises(ValueError, match="layouts"):
        manifests[0].changes_to(
            Manifest(ManifestLayout(fanout=2), manifests[1].levels, manifests[1].shards)
        )


def test_single_leaf_is_root_and_empty_table_has_no_root(spark):
    row = (7, None, "en", 2, "é")
    expected = digest("1:7", "-", "2:en", "1:2", "2:é")
    assert collect_sorted_rows(build_manifest(table(spark, [row])).proofs()) == [
        (7, *[expected] * 3, [])
    ]
    empty_manifest = build_manifest(table(spark, []))
    assert (
        empty_manifest.root() is None
        and empty_manifest.verify(table(spark, [row])).isEmpty()
    )
    assert empty_manifest.proofs_of(table(spark, [row])).isEmpty()
    assert empty_manifest.changes_to(empty_manifest).isEmpty()
