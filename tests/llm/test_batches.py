import pyarrow as pa

from tests.support import settings
from watchfloor.llm.batches import CHUNK_BYTES, limit_arrow_batch_size, map_groups

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def size_of(rows):
    return pa.record_batch({"rows": [rows.num_rows], "bytes": [rows.nbytes]})


def test_arrow_batch_size_limit_preserves_rows_and_groups(spark):
    texts_df = spark.range(0, 200, 1, 1).selectExpr(
        "0 AS part", "repeat('x', 100000 + int(id)) AS text"
    )
    with settings(spark, {BATCH_SETTING: "1g"}):
        assert (
            limit_arrow_batch_size(texts_df).sparkSession.conf.get(BATCH_SETTING)
            == "1g"
        )
        spark.conf.unset(BATCH_SETTING)
        limited_df = limit_arrow_batch_size(texts_df)
        schema = "rows bigint, bytes bigint"
        batch_sizes = limited_df.mapInArrow(
            lambda batches: map(size_of, batches), schema
        ).collect()
        group_sizes = map_groups(
            limited_df, "part", lambda group: pa.table(size_of(group)), schema
        ).collect()
    assert sum(batch.rows for batch in batch_sizes) == 200
    assert max(batch.bytes for batch in batch_sizes) < 3 * CHUNK_BYTES
    assert [group.rows for group in group_sizes] == [200]
