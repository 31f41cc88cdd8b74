"""Tests for duplicate report detection, checked against brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.builders import TODAY, lot, lots_table
from tests.comparison import assert_rows
from yardbook.operators import copies


def make_reports(spark, head_counts):
    """Build one same-day report per saleyard, with lots that differ only in head count."""
    rows = (
        lot(saleyard=yard, head_count=n)
        for yard in head_counts
        for n in head_counts[yard]
    )
    return lots_table(spark, rows)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_near_duplicates_match_brute_force_jaccard_similarity(spark, threshold):
    rng = Random(2)
    reports = {
        f"Y{n:03d}": rng.sample(range(11), rng.randint(1, 11)) for n in range(120)
    }
    expected = []
    for a, b in combinations(reports, 2):
        intersection = set(reports[a]) & set(reports[b])
        union = set(reports[a]) | set(reports[b])
        if len(intersection) >= threshold * len(union):
            expected.append(
                (TODAY, a, b, len(intersection), len(intersection) / len(union))
            )
    assert {float(threshold), 1.0} < {pair[-1] for pair in expected}
    assert_rows(
        copies.near_copied_reports(make_reports(spark, reports), threshold), expected
    )


def test_shared_boilerplate_produces_no_candidate_pairs(spark, monkeypatch):
    find_candidates = copies._candidates
    candidates = []

    def candidates_spy(*args):
        candidates.append(find_candidates(*args))
        return candidates[-1]

    monkeypatch.setattr(copies, "_candidates", candidates_spy)
    reports = {
        f"Yard {n}": [*range(17), 1000 + n, 2000 + n, 3000 + n] for n in range(200)
    }
    assert_rows(copies.near_copied_reports(make_reports(spark, reports)), [])
    assert candidates[0].count() == 0


def test_same_value_in_adjacent_column_is_not_a_duplicate(spark):
    rows = [
        lot(saleyard="Alder", min_lwt_ckg=5),
        lot(saleyard="Birch", max_lwt_ckg=5),
        *[lot(saleyard="Cedar", min_lwt_ckg=5, category="Steer ")] * 2,
    ]
    actual = copies.copied_reports(lots_table(spark, rows))
    assert_rows(
        actual, [("Alder", TODAY, "Alder", 2, 1), ("Cedar", TODAY, "Alder", 2, 1)]
    )
