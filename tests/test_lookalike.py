"""Look-alike answers on a small catalog made up for the test."""

from pyspark.sql import functions as F

from cardlens import schemas
from cardlens.operators.synthesis import _padded


def _tables(spark, folder, requested):
    catalog = [(1, "A.B", "P", [1.0, 0.0]), (2, "AB", "P", [0.9, 0.1]), (3, "Other", "P", [0.0, 1.0])]
    rows = spark.createDataFrame(catalog, "catalog_id long, merchant_name string, persona string, embedding array<double>")
    (rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in schemas.MERCHANT_CATALOG])
     .write.mode("overwrite").parquet(f"{folder}/merchant_catalog.parquet"))
    names = spark.createDataFrame([(k, n) for k, n in enumerate(requested)], "request_id long, merchant_name string")
    (names.select(*[F.col(f.name) if f.name in names.columns else F.lit(None).cast(f.dataType).alias(f.name)
                    for f in schemas.MERCHANT_REQUESTS])
     .write.mode("overwrite").parquet(f"{folder}/merchant_requests.parquet"))
    return str(folder)


def test_padding_never_cuts(spark):
    rows = spark.createDataFrame([("7",), ("10001",), ("10002",)], "n string").select(_padded(F.col("n"), 4))
    assert [r[0] for r in rows.collect()] == ["0007", "10001", "10002"]
