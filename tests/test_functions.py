"""Message decoding and encoding, time parsing, stamps and the rate stream."""

import datetime as dt

from pyspark.sql import functions as F

from streamforge.functions.orders import ORDER_FIELDS, decode_orders, encode_row_text, parse_utc_time
from streamforge.functions.stamps import load_stamp, random_score, utc_stamp
from streamforge.sources.rate import even_values, rate_stream
from streamforge.streaming.sinks import drain, parquet_sink


def _messages(spark, values):
    rows = [(v, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, offset long").withColumn("partition", F.lit(0)).withColumn(
        "timestamp", F.current_timestamp()
    )


def test_decoding_rules(spark):
    # Made-up message values for the test, deliberately broken in places.
    values = [
        b'{"order_id":1,"z":2}',
        b'{"order_id":{"q":1}}',
        b'{"Order_Id":"x"}',
        b"{bad",
        b"",
        None,
        b"\xff\xfe\x00",
        b'{"order_id":" A1 ","order_status":null}',
        b' {"order_id":"x"}\r\n',
        b'{"order_id":"x"} junk',
        b'{"order_id":"x"}{"order_id":"y"}',
        b'{"order_id":"x"},{"order_id":"y"}',
        b'{"order_id":"x"}]',
        b'{"order_id":"x"}],[{"order_id":"y"}',
        b'[{"order_id":"x"}]',
        b"{'order_id':'x'}",
    ]
    got = [r["order_id"] for r in decode_orders(_messages(spark, values)).orderBy("offset").collect()]
    assert got == ["1", '{"q":1}', None, None, None, None, None, " A1 ", "x"] + [None] * 7


def test_decoded_columns(spark):
    df = decode_orders(_messages(spark, [b"{}"]))
    assert df.columns == ORDER_FIELDS + ["partition", "offset", "timestamp"]


def test_row_text(spark):
    # A made-up order row.
    df = spark.createDataFrame([("a1", None, 41)], "a string, b string, offset long")
    assert df.select(encode_row_text(["a", "b", "offset"]).alias("v")).first()["v"] == "{a1, null, 41}"


def test_payload_times_parse_as_utc(spark):
    df = spark.createDataFrame(
        [("2026-03-01 10:00:00",), ("2026-03-01T10:00:00.250000Z",), ("0000-00-00 00:00:00",), ("soon",), (None,)], "s string"
    )
    got = [r["p"] for r in df.select(parse_utc_time("s").alias("p")).collect()]
    utc = dt.timezone.utc
    assert got[0].astimezone(utc) == dt.datetime(2026, 3, 1, 10, 0, tzinfo=utc)
    assert got[1].astimezone(utc) == dt.datetime(2026, 3, 1, 10, 0, 0, 250000, tzinfo=utc)
    assert got[2:] == [None, None, None]


def test_load_stamp_is_fourteen_utc_digits(spark):
    moment = dt.datetime(2026, 3, 1, 23, 59, 58, tzinfo=dt.timezone(dt.timedelta(hours=-5)))
    assert load_stamp(moment) == "20260302045958"
    df = spark.createDataFrame([(moment,)], "t timestamp")
    assert df.select(utc_stamp(F.col("t"), spark.conf.get("spark.sql.session.timeZone")).alias("s")).first()["s"] == "20260302045958"


def test_random_score_range(spark):
    values = [r["s"] for r in spark.range(20000).select(random_score(1).alias("s")).collect()]
    assert min(values) == 0.0 and max(values) == 100.0
    assert all(v == round(v) for v in values)
    ends = sum(v in (0.0, 100.0) for v in values) / 2
    inner = sum(v == 50.0 for v in values)
    assert ends < inner


def test_rate_stream_even_values(spark, tmp_path):
    stream = even_values(rate_stream(spark, 10, repeatable=True))
    query = parquet_sink(stream, str(tmp_path / "out"), str(tmp_path / "cp"), trigger={"once": True})
    drain(query)
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert rows and all(r["value"] % 2 == 0 for r in rows)
    assert all(r["is_jubilee"] == ("true" if r["value"] % 10 == 0 else "false") for r in rows)
