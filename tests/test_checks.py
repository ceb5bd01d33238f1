"""Repeated keys of deliveries."""

from __future__ import annotations

from feedloom.operators.checks import duplicate_keys
from tests.compare import shuffled_rows


def test_only_repeated_keys_move(spark, tmp_path):
    def written(hashes):
        hashes.write.parquet(f"{tmp_path}/hashes")
        return spark.read.parquet(f"{tmp_path}/hashes")

    rows = [(1, f"p{i}", "w", None) for i in range(2000)] + [(1, "P7 ", "w", None), (2, "p8", "w", None), (1, "p9", "w", "price")]
    valid = spark.createDataFrame(rows, "delivery_id long, product_id_1c string, stock_id_1c string, error_field string")
    found = duplicate_keys(price_valid=valid, stage=written)
    assert [tuple(r) for r in found.collect()] == [(1, "price", "p7", "w", 2)]
    assert shuffled_rows(found) <= 2
