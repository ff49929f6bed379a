import os
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    add_conflicting_columns,
    create_documents_df,
)


class Corpus(NamedTuple):
    """Test documents as Python rows, as a DataFrame, and as a Parquet folder that the predefined jobs can read."""

    rows: list[Doc]
    docs: DataFrame
    folder: str


def _write_corpus(spark, folder, rows):
    add_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    return Corpus(rows, spark.read.parquet(f"{folder}/documents.parquet"), str(folder))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Edge cases: nulls in every column, empty and very long texts, duplicate rows and IDs, column name conflicts."""
    return _write_corpus(spark, tmp_path_factory.mktemp("awkward"), EDGE_CASE_DOCS)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return _write_corpus(spark, tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(scope="session")
def crawl(spark):
    """A thousand documents with duplicates, low-quality text, PII and license notices."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = pq.read_table(
        f"{folder}/documents.parquet", columns=list(Doc._fields)
    ).to_pylist()
    return Corpus(
        [Doc(**row) for row in rows],
        spark.read.parquet(f"{folder}/documents.parquet"),
        folder,
    )


@pytest.fixture(params=["awkward", "empty", "crawl"])
def corpus(request):
    return request.getfixturevalue(request.param)
