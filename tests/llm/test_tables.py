import pyarrow as pa
from pyspark.sql import functions as F

from feedloom.llm.tables import BATCH_SETTING, saved


def test_steps_get_their_rows_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    before = spark.conf.get(BATCH_SETTING)
    rows = spark.range(0, 9000, 1, 1).select(F.repeat(F.lit("text "), 500).alias("text"))
    found = saved(rows.mapInArrow(sizes, "rows long, size long")).collect()
    assert sum(r["rows"] for r in found) == 9000
    assert max(r["size"] for r in found) < 4 << 20
    assert spark.conf.get(BATCH_SETTING) == before
