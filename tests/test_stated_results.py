"""Check that each query with a reference SQL statement returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tapemill import plain_sql, registry
from tests.compare import assert_matches_reference

QUERIES = registry.get_all_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, datasets):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def compare_with_reference(name: str, dataset: str) -> None:
        assert_matches_reference(
            QUERIES[name](spark, datasets[dataset]), name, datasets[dataset]
        )

    selected_tests = request.session.items
    cases = [
        item.callspec.params for item in selected_tests if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["dataset"]): pool.submit(compare_with_reference, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if plain_sql.has_statement(name)]
)
@pytest.mark.parametrize("dataset", ["given", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, name, dataset):
    comparisons[name, dataset].result()
