from __future__ import annotations

import pyarrow as pa

from plantgrid.llm.texts import BATCH, TEXTS, written


def test_written_steps_send_few_texts_to_python_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    before = spark.conf.get(BATCH)
    found = written(spark.range(0, 5 * TEXTS, 1, 1).mapInArrow(sizes, "rows bigint"), "batch-sizes")
    rows = [r.rows for r in found.collect()]
    assert sum(rows) == 5 * TEXTS and max(rows) <= TEXTS
    assert spark.conf.get(BATCH) == before
