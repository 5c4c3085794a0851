"""A caller's decoder or batch function sees every row once, though good and refused rows are both wanted."""

import numpy as np
from kiln.plans import images

SCHEMA = "photo_id bigint, label string, path string, content binary"


def _photos(spark):
    # Made-up files: a good one holds three bytes, the colour of its only pixel.
    rows = [(i, "rose", f"/{i}", bytearray(b"abc" if i % 4 else b"broken")) for i in range(40)]
    return spark.createDataFrame(rows, SCHEMA)


def test_a_decoder_sees_each_row_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def decoder(content):
        seen.add(1)
        return np.frombuffer(content, np.uint8).reshape(1, 1, 3)

    decoded = images.decode_rows(_photos(spark), decoder=decoder)
    assert decoded.raw.count() == 30 and decoded.images.select("data").distinct().count() == 1
    assert sorted(r.photo_id for r in spark.read.parquet(decoded.quarantine).collect()) == list(range(0, 40, 4))
    assert seen.value == 40
