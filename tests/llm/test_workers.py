import pyarrow as pa

from tests.support import settings
from tunemart.llm.workers import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, prepare_workers


def test_limits_arrow_batch_size_without_truncating_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {
                    "rows": [len(batch)],
                    "bytes": [sum(map(len, batch["text"].to_pylist()))],
                }
            )

    prepare_workers(spark)
    texts_df = spark.range(0, 2_000, 1, 1).selectExpr(
        f"repeat('x', if(id = 0, {2 * BATCH_BYTES}, 10000)) AS text"
    )
    oversized_batch, *other_batches = texts_df.mapInArrow(
        measure_batches, "rows bigint, bytes bigint"
    ).collect()
    assert oversized_batch == (1, 2 * BATCH_BYTES)
    assert sum(batch.rows for batch in other_batches) == 1_999
    assert max(batch.bytes for batch in other_batches) <= BATCH_BYTES + 10_000


def test_preserves_explicitly_configured_batch_size(spark):
    with settings(spark, {BATCH_BYTES_CONFIG_KEY: "32m"}):
        prepare_workers(spark)
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"
