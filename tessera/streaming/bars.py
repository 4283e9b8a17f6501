"""Returns of the price export kept current while new export lines arrive.

Lines of each index arrive in file order (ascending ``seq``). Next to the returns,
every micro-batch stores the last five lines of each index, which is all that the
next batch's 1-line and 5-line returns look back on. So a batch computes its own
lines only, with the same windows as the batch job. Lines without an index name
get null returns. A batch that was stored in full before a stop is left as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.timeseries import with_market_measures
from tessera.sources.publishing import batch_stored, publish_batch
from tessera.streaming.feed import _run, _stored

MEASURES = ["daily_return", "weekly_return"]
LOOKBACK = 5


def append_bar_returns(batch: DataFrame, batch_id: int, out_path: str) -> None:
    """Store the returns of a micro-batch and the lines that the next one looks back on."""
    spark, path = batch.sparkSession, out_path.rstrip("/")
    if batch_stored(spark, path, batch_id):
        return
    lines = batch.select("seq", "index_name", "trade_date", F.col("close_px").cast("double"), F.lit(True).alias("is_new"))
    earlier = _stored(spark, f"{path}/_last_lines/batch_id={batch_id - 1}", lines.schema)
    known = lines if earlier is None else earlier.withColumn("is_new", F.lit(False)).unionByName(lines)
    returns = (
        with_market_measures(known, "index_name", ["seq", "is_new"], F.col("seq"), "close_px", MEASURES)
        .where("is_new")
        .select("seq", "index_name", "trade_date", *MEASURES)
    )

    newest = Window.partitionBy("index_name").orderBy(F.col("seq").desc(), F.col("is_new").desc())
    last = (
        known.where(F.col("index_name").isNotNull())
        .withColumn("_age", F.row_number().over(newest))
        .where(F.col("_age") <= LOOKBACK)
        .drop("_age")
    )
    publish_batch(spark, f"{path}/_last_lines", batch_id, last.write.parquet)
    publish_batch(spark, path, batch_id, returns.write.parquet)


def start_bar_returns(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each line's returns to ``out_path`` (Parquet), exactly once."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: append_bar_returns(batch, batch_id, out_path)
    )
    return _run(writer, available_now)


def read_bar_returns(spark: SparkSession, path: str) -> DataFrame:
    """The returns that ``start_bar_returns`` has stored so far."""
    return spark.read.parquet(path).select("seq", "index_name", "trade_date", *MEASURES)
