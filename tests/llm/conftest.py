import pytest

from tests.planning import checked_writes


@pytest.fixture(scope="module", autouse=True)
def few_partitions_and_scalable_plans(configured):
    with configured({"spark.sql.shuffle.partitions": "3"}), checked_writes():
        yield
