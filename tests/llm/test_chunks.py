"""Tests that workers receive every row, in size-limited batches and chunks."""

import pytest
from pyspark.sql import functions as F

from placetally.llm.chunks import BATCH_BYTES_SETTING, map_chunks
from tests.comparing import collect_sorted_rows

MEGABYTE = 1024 * 1024
ROWS, ROW_BYTES = 2_000, 10_000


@pytest.mark.parametrize(
    ("own_limit", "limit"), [(None, 4 * MEGABYTE), ("9m", 9 * MEGABYTE)]
)
def test_batch_size_uses_default_limit_unless_session_overrides_it(
    spark, own_limit, limit
):
    def measure_chunk(chunk):
        return {"rows": [len(chunk)], "batch_bytes": [chunk["text"].buffers()[-1].size]}

    session = spark.newSession()
    if own_limit:
        session.conf.set(BATCH_BYTES_SETTING, own_limit)
    texts_df = session.range(ROWS, numPartitions=1).select(
        F.repeat(F.lit("x"), ROW_BYTES).alias("text")
    )
    row_counts, batch_bytes = zip(
        *collect_sorted_rows(
            map_chunks(texts_df, measure_chunk, "rows INT, batch_bytes BIGINT")
        )
    )
    assert sum(row_counts) == ROWS and (max(row_counts) - 1) * ROW_BYTES < 2 * MEGABYTE
    assert max(batch_bytes) == pytest.approx(limit, abs=2 * ROW_BYTES)
