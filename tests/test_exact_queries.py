"""Check every query that has an exact result against its brute-force implementation."""

import pytest

from shelfrank.plans import all_queries
from tests.brute_force import queries as brute_force
from tests.compare import assert_same_rows

EXACT_QUERIES = [
    query for name, query in all_queries().items() if hasattr(brute_force, name)
]

# This is the only model fitted iteratively, so it is only accurate to its convergence tolerance.
TOLERANCES = {"fit_ridge_on_term_weights": 1e-6}


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_brute_force(query, rows, shop):
    name = query.__name__
    assert_same_rows(rows, getattr(brute_force, name)(shop), TOLERANCES.get(name, 1e-8))
