"""How the corpus jobs read and write texts."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetlake.llm import common


def test_long_texts_are_read_and_written_in_small_batches(spark):
    common.prepare(spark)
    texts = spark.range(0, 4000, 1, 1).select(F.expr("concat_ws('', transform(sequence(1, 200), k -> sha2(concat(id, ' ', k), 256)))").alias("text"))
    saved = common.save(texts, "long-texts")
    files = [pq.ParquetFile(f.removeprefix("file://")) for f in saved.inputFiles()]
    assert max(f.metadata.row_group(i).column(0).total_compressed_size for f in files for i in range(f.num_row_groups)) < 20 << 20
    assert int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")) <= 256
