import numpy as np
import pytest
from pyspark.errors import PythonException

from rowtide.llm.token_files import count_tokens, list_token_files
from tests.llm.corpora import add_conflicting_columns

# The same two bytes also appear at an unaligned offset when token id 256 is followed by 2.
SEPARATOR_TOKEN_ID = 0x0201


def brute_force_document_spans(token_ids):
    start = doc_index = 0
    for position, token_id in enumerate(token_ids):
        if token_id == SEPARATOR_TOKEN_ID:
            yield doc_index, start, position - start, True
            start, doc_index = position + 1, doc_index + 1
    if start < len(token_ids):
        yield doc_index, start, len(token_ids) - start, False


@pytest.mark.parametrize(
    ("dtype", "block_ids"), [("<u2", 1), ("<u2", 7), ("<u4", 64), (">i4", 1 << 20)]
)
def test_counts_documents_spanning_block_boundaries(spark, tmp_path, dtype, block_ids):
    files = {
        "mixed.bin": np.random.default_rng(0)
        .choice([SEPARATOR_TOKEN_ID, 256, 2, 9, 9, 9], 300)
        .tolist(),
        "one long #1.bin": [SEPARATOR_TOKEN_ID, *[5] * 200, SEPARATOR_TOKEN_ID, 5],
        "never closed.bin": [256, 2] * 20,
        "all empty.bin": [SEPARATOR_TOKEN_ID] * 15,
        "nothing.bin": [],
    }
    for name, token_ids in files.items():
        (tmp_path / name).write_bytes(np.array(token_ids, dtype).tobytes() + b"\1")
    (tmp_path / "notes.txt").write_text("not a token file")

    actual = count_tokens(
        list_token_files(spark, str(tmp_path)), SEPARATOR_TOKEN_ID, dtype, block_ids
    ).collect()
    expected = [
        (name, *span)
        for name, token_ids in files.items()
        for span in brute_force_document_spans(token_ids)
    ]
    assert sorted((row.path.rpartition("/")[2], *row[1:]) for row in actual) == sorted(
        expected
    )


def test_file_listing_edge_cases(spark, tmp_path):
    path = tmp_path / "ids.bin"
    path.write_bytes(np.array([4, 4, SEPARATOR_TOKEN_ID], "<u2").tobytes())

    def collect_counts(*rows):
        files_df = add_conflicting_columns(
            spark.createDataFrame(list(rows), "path STRING, length BIGINT")
        )
        return [row[1:] for row in count_tokens(files_df, SEPARATOR_TOKEN_ID).collect()]

    assert (
        collect_counts()
        == collect_counts((None, 6), (path.as_uri(), None), ("file:/absent.bin", 0))
        == []
    )
    assert collect_counts(
        (path.as_uri(), 6), (path.as_uri(), 6), (path.as_uri(), 2)
    ) == [(0, 0, 2, True)]
    with pytest.raises(PythonException, match="shorter than listed"):
        collect_counts((path.as_uri(), 8))
