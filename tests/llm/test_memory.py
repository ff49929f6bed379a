import pyarrow as pa
import pytest

from rowtide.llm import memory

TEXT_BYTES = 100_000


def test_limits_arrow_batch_size_without_truncating_text(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"texts": [len(batch)], "bytes": [batch.nbytes]})
            for batch in batches
        )

    texts_df = (
        spark.newSession()
        .range(0, 100, numPartitions=1)
        .selectExpr(f"rpad(string(id), {TEXT_BYTES}) AS text")
    )
    batches = (
        memory.limit_arrow_batch_size(texts_df)
        .mapInArrow(measure_batches, "texts BIGINT, bytes BIGINT")
        .collect()
    )
    assert (
        sum(batch.texts for batch in batches) == 100
        and sum(batch.bytes for batch in batches) >= 100 * TEXT_BYTES
    )
    assert max(batch.bytes for batch in batches) <= memory.BATCH_BYTES + 2 * TEXT_BYTES


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(memory.BATCH_BYTES_SETTING, "32m")
    memory.limit_arrow_batch_size(session.range(1))
    assert session.conf.get(memory.BATCH_BYTES_SETTING) == "32m"


def test_restores_memory_pool_and_keeps_results_valid_after_exception():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(OSError), memory.borrowed():
        result = pa.array(range(1000))
        raise OSError
    assert (
        pa.default_memory_pool().backend_name == original_backend
        and result.to_pylist() == list(range(1000))
    )
