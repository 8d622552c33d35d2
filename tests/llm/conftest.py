import pytest

from tests.support import collect_tuples
from tollbook.llm.jobs import read_table


@pytest.fixture(scope="session")
def sample_rows(spark, sample_dir):
    """Return the sample corpus as ``(doc_id, text)`` tuples."""
    return collect_tuples(read_table(spark, sample_dir, "documents"), "doc_id", "text")


@pytest.fixture(scope="session")
def sample_labels(spark, sample_dir):
    return dict(
        collect_tuples(read_table(spark, sample_dir, "labels"), "doc_id", "quality")
    )
