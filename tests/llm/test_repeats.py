"""Test suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from chandlery.llm import jobs, whole_repeats
from chandlery.llm.repeats import remove_repeats, find_repeat_groups
from chandlery.llm.suffix_array import find_maximal_repeats
from tests.llm.samples import collect_by_id, documents, generate_text
from tests.plans import NO_BROADCAST_CONF, get_final_plan


def find_reference_repeats(texts, length):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - length + 1):
            if data[pos : pos + length] in seen:
                removed_mask[pos : pos + length] = True
            seen.add(data[pos : pos + length])
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        result[doc_id] = (len(data), list(map(tuple, spans.tolist())), kept_bytes)
    return result


def find_maximal_repeat_groups(texts, length):
    """Extend repeated windows byte by byte and list all occurrences of each maximal repeat."""
    data = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    windows, rows = defaultdict(list), []
    for doc_id in sorted(data):
        for pos in range(len(data[doc_id]) - length + 1):
            windows[data[doc_id][pos : pos + length]].append((doc_id, pos))
    stack = [(length, occurrences) for occurrences in windows.values()]
    while stack:
        size, occurrences = stack.pop()
        if (
            len(
                {
                    data[doc_id][pos - 1] if pos else (doc_id,)
                    for doc_id, pos in occurrences
                }
            )
            < 2
        ):
            continue
        branches = defaultdict(list)
        for doc_id, pos in occurrences:
            branches[data[doc_id][pos + size : pos + size + 1] or doc_id].append(
                (doc_id, pos)
            )
        if len(branches) > 1:
            rows += [
                (*occurrences[0], size, len(occurrences), *occurrence)
                for occurrence in occurrences
            ]
        stack += [(size + 1, branch) for branch in branches.values()]
    return sorted(rows)


def collect_sorted_groups(groups_df):
    return sorted(zip(*groups_df.toArrow().to_pydict().values()))


def make_edge_case_texts():
    rng = random.Random(3)
    passage = generate_text(70, 1)
    line = generate_text(10, 2)
    long_text = generate_text(25_000, 3)
    ascii_text = "".join(rng.choices("abcdefgh", k=400))
    texts = [
        *(
            f"{generate_text(n % 30, n)} {passage[n % 7 :]} {generate_text(n % 20, -n)}"
            for n in range(100, 140)
        ),
        *(
            f"{generate_text(n % 9, n)}\n{line}\n{generate_text(20, n % 5)}"
            for n in range(200, 240)
        ),
        *(passage[:pos] + "#" + passage[pos:] for pos in range(0, len(passage), 37)),
        *[None, "", "a" * 99, "a" * 100, "a" * 101, "b" * 101],
        *["é" * 400, "\x00" * 250, "xyz" * 300],
        *[
            ascii_text,
            ascii_text[:99],
            ascii_text[5:105],
            ascii_text[:99],
            ascii_text[::-1] * 2,
        ],
        *(generate_text(n_words, n_words) * 9 for n_words in (1, 2, 5, 9, 14, 30)),
        "".join(rng.choices("ab", [30, 1], k=3000)),
        long_text,
        long_text,
        long_text[1000:] + passage,
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -4))


@pytest.mark.parametrize("length, anchor_segments", [(100, 2048), (100, 3), (12, 40)])
@pytest.mark.usefixtures("small_batches")
def test_removes_only_later_occurrences_of_repeated_windows(
    spark, length, anchor_segments
):
    texts = make_edge_case_texts()
    actual_df = remove_repeats(documents(spark, texts), length, anchor_segments)
    assert collect_by_id(
        actual_df, "n_bytes", "spans", "kept"
    ) == find_reference_repeats(texts, length)


def test_removed_repeats_job_matches_reference(spark, sample, sample_texts):
    actual_df = jobs.removed_repeats(spark, sample)
    assert collect_by_id(
        actual_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in find_reference_repeats(
            sample_texts, 100
        ).items()
    }


@pytest.mark.usefixtures("small_batches")
def test_long_passage_forms_one_group_with_all_occurrences(spark):
    passage = generate_text(150, 1)
    other_passage = generate_text(40, 2)
    size = len(passage.encode())
    texts = {
        1: f"A{passage}B",
        2: f"CC{passage}D{passage}",
        3: f"{other_passage}E",
        4: f"F{other_passage}",
    }
    groups_df = find_repeat_groups(documents(spark, texts))
    assert sorted(map(tuple, groups_df.collect())) == [
        (1, 1, size, 3, 1, 1),
        (1, 1, size, 3, 2, 2),
        (1, 1, size, 3, 2, size + 3),
        (3, 0, len(other_passage.encode()), 2, 3, 0),
        (3, 0, len(other_passage.encode()), 2, 4, 1),
    ]


def test_repeat_is_not_split_by_more_frequent_substring(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=1100))
    texts = {1: f"A{passage}B", 2: f"C{passage}D", 3: f"E{passage[400:700]}F"}
    groups = {
        row[:4]
        for row in collect_sorted_groups(find_repeat_groups(documents(spark, texts)))
    }
    assert groups == {(1, 1, 1100, 2), (1, 401, 300, 3)}


@pytest.mark.parametrize("length, anchor_segments", [(100, 2048), (100, 3), (40, 40)])
@pytest.mark.usefixtures("small_batches")
def test_nested_overlapping_and_periodic_groups_are_maximal_and_complete(
    spark, length, anchor_segments
):
    texts = make_edge_case_texts()
    groups = collect_sorted_groups(
        find_repeat_groups(documents(spark, texts), length, anchor_segments)
    )
    assert groups == find_maximal_repeat_groups(texts, length)

    # The spans removed by `remove_repeats` must equal the union of all non-first occurrences.
    removals = find_reference_repeats(texts, length)
    coverage_masks = {
        doc_id: np.zeros(size, bool) for doc_id, (size, _, _) in removals.items()
    }
    for *first_occurrence, size, _, doc_id, pos in groups:
        coverage_masks[doc_id][pos : pos + size] |= [doc_id, pos] != first_occurrence
    for doc_id, (_, spans, _) in removals.items():
        boundaries = np.flatnonzero(
            np.diff(coverage_masks[doc_id], prepend=False, append=False)
        )
        assert boundaries.tolist() == [boundary for span in spans for boundary in span]


def test_nested_repeat_occurrences_are_not_shuffled(spark, configure):
    configure(NO_BROADCAST_CONF)
    texts = {1: "A" + "xyz" * 200}
    groups_df = find_repeat_groups(documents(spark, texts))
    assert "Exchange" not in get_final_plan(groups_df).partition("MapInArrow")[0]
    assert collect_sorted_groups(groups_df) == find_maximal_repeat_groups(texts, 100)


def test_suffix_over_inline_position_limit_keeps_all_occurrences(spark, monkeypatch):
    monkeypatch.setattr(whole_repeats, "CARRIED_PLACES", 3)
    passage = generate_text(40, 1)
    continuation = generate_text(30, 2)
    texts = dict(
        enumerate(
            [passage] * 6 + [passage + continuation] * 2 + ["ab" * 70] * 4 + ["ab" * 80]
        )
    )
    assert collect_sorted_groups(
        find_repeat_groups(documents(spark, texts))
    ) == find_maximal_repeat_groups(texts, 100)


def test_repeated_passages_job_matches_reference(spark, sample, sample_texts):
    assert collect_sorted_groups(
        jobs.repeated_passages(spark, sample)
    ) == find_maximal_repeat_groups(sample_texts, 100)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, {})).count() == 0
    assert find_repeat_groups(documents(spark, {})).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_find_maximal_repeats_matches_brute_force(seed):
    rng = random.Random(seed)
    random_texts = sorted(
        bytes(rng.choices(b"\x00\xff", k=rng.randint(3, 14))) for _ in range(6)
    )
    random_texts.insert(0, random_texts[0])
    contexts = defaultdict(list)
    occurrences = defaultdict(set)
    for text_idx, text in enumerate(random_texts):
        for start in range(len(text)):
            for end in range(start + 3, len(text) + 1):
                contexts[text[start:end]].append(
                    (text[:start][-1:] or text_idx, text[end : end + 1] or text_idx)
                )
                occurrences[text[start:end]].add((text, start))
    expected = [
        (repeat, sorted(occurrences[repeat]))
        for repeat, context_pairs in contexts.items()
        if all(len(set(side)) > 1 for side in zip(*context_pairs))
    ]

    texts, counts = zip(
        *((text, len(list(group))) for text, group in groupby(random_texts))
    )
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array(list(map(len, texts)))
    repeats = find_maximal_repeats(data, lengths, np.array(counts), 3)
    suffixes = [
        (texts[text_idx], offset)
        for text_idx, offset in zip(repeats.text, repeats.offset)
    ]
    actual = [
        (suffixes[first][0][suffixes[first][1] :][:length], sorted(suffixes[first:end]))
        for length, first, end in zip(repeats.length, repeats.first, repeats.end)
    ]
    assert sorted(actual) == sorted(expected)
