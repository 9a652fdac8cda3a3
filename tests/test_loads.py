"""Load-time partitions and paced CSV streams over CSV files the tests write."""

import os
import time

from pyspark.sql import functions as F

from streamforge.plans import loads
from streamforge.sources.files import CATEGORY_SCHEMA
from streamforge.streaming.loads import load_batch


def _land_csv(spark, rows, folder, files):
    # Made-up category rows, written as CSV files with rising file times.
    os.makedirs(folder, exist_ok=True)
    scratch = folder + "-scratch"
    df = spark.createDataFrame(rows, CATEGORY_SCHEMA)
    (
        df.repartition(files).write.option("header", "true").option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(scratch)
    )
    parts = sorted(f for f in os.listdir(scratch) if f.endswith(".csv"))
    base = time.time() - 1000
    for i, name in enumerate(parts):
        os.replace(f"{scratch}/{name}", f"{folder}/f{i}.csv")
        os.utime(f"{folder}/f{i}.csv", (base + i, base + i))
    return len(parts)


ROWS = [
    ("audio", "audio"),
    ("audio", "audio"),
    (" moda ", "Fashion "),
    ("cama", None),
    ("pet", ""),
    ("utilidades_domésticas", "HOUSEWARES"),
] + [(f"c{i}", f"category {i}") for i in range(20)]


def _expected():
    return sorted(((a, b if b else None) for a, b in ROWS), key=str)


def test_batch_load_twice_gives_two_stamps(spark, tmp_path):
    folder = str(tmp_path / "csv")
    _land_csv(spark, ROWS, folder, 1)
    work = str(tmp_path / "work")
    loads.category_batch_load(spark, folder, stamp="20260301000000", work_dir=work)
    df = loads.category_batch_load(spark, folder, stamp="20260301000100", work_dir=work)
    assert dict(df.groupBy("p_date").count().collect()) == {"20260301000000": len(ROWS), "20260301000100": len(ROWS)}
    assert df.schema["p_date"].dataType.simpleString() == "string"
    one = df.where(F.col("p_date") == "20260301000000")
    assert sorted(map(tuple, one.select(*CATEGORY_SCHEMA.fieldNames()).collect()), key=str) == _expected()


def test_per_run_load_and_rerun(spark, tmp_path):
    folder = str(tmp_path / "csv")
    _land_csv(spark, ROWS, folder, 4)
    work = str(tmp_path / "work")
    first = loads.category_stream_load_per_run(spark, folder, work_dir=work)
    assert first.select("p_date").distinct().count() == 1
    assert sorted(map(tuple, first.select(*CATEGORY_SCHEMA.fieldNames()).collect()), key=str) == _expected()
    again = loads.category_stream_load_per_run(spark, folder, work_dir=work)
    assert again.count() == len(ROWS)


def test_per_batch_load_laws(spark, tmp_path):
    folder = str(tmp_path / "csv")
    files = _land_csv(spark, ROWS, folder, 3)
    df = loads.category_stream_load_per_batch(spark, folder, work_dir=str(tmp_path / "work"))
    rows = df.collect()
    assert len(rows) == len(ROWS)
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"], set()).add(r["p_date"])
    assert len(by_file) == files and all(len(v) == 1 for v in by_file.values())
    stamps = [next(iter(v)) for _, v in sorted(by_file.items())]
    assert len(set(stamps)) == files and stamps == sorted(stamps)


def test_paced_stream_one_batch_per_file(spark, tmp_path):
    folder = str(tmp_path / "houses")
    os.makedirs(folder)
    # Made-up house rows, one CSV file per group.
    header = ",".join(f.name for f in loads.HOUSE_CSV_SCHEMA.fields)
    base = time.time() - 1000
    for i in range(3):
        lines = [header] + [
            f"{100 * i + j},2025-05-01 00:00:00,{1000.5 + j},3.0,2.0,1000,2000,1.0,0,0,3,1000,0,1990,0,Main St,City{i},WM 1,Westmark"
            for j in range(4)
        ]
        with open(f"{folder}/h{i}.csv", "w") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(f"{folder}/h{i}.csv", (base + i, base + i))
    df = loads.csv_stream_paced(spark, folder, work_dir=str(tmp_path / "work"))
    rows = df.collect()
    assert len(rows) == 12 and df.select("batch_id").distinct().count() == 3
    for r in rows:
        assert r["batch_id"] == r["house_id"] // 100


def test_inferred_schema_is_pinned(spark, tmp_path):
    folder = str(tmp_path / "houses")
    os.makedirs(folder)
    header = ",".join(f.name for f in loads.HOUSE_CSV_SCHEMA.fields)
    line = "5000000000,2025-05-01 00:00:00,1000.5,3.0,2.25,1000,2000,1.0,0,0,3,1000,0,1990,0,Main St,City,WM 1,Westmark"
    with open(f"{folder}/h.csv", "w") as fh:
        fh.write(header + "\n" + line + "\n")
    rows = loads.csv_inferred_pinned(spark, folder, work_dir=str(tmp_path / "work")).orderBy("position").collect()
    types = {r["column_name"]: r["data_type"] for r in rows}
    assert types["house_id"] == "bigint" and types["date"] == "timestamp" and types["price"] == "double"
    assert types["sqft_living"] == "int" and types["street"] == "string"
    from streamforge.sources.files import csv_table, load_schema

    batch = csv_table(spark, folder)
    assert load_schema(spark, str(tmp_path / "work" / "schema")) == batch.schema
    streamed = spark.read.parquet(str(tmp_path / "work" / "rows" / "out"))
    assert streamed.schema == batch.schema
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_per_batch_load_resumes_after_restart(spark, tmp_path):
    folder = str(tmp_path / "csv")
    _land_csv(spark, ROWS[:10], folder, 2)
    work = str(tmp_path / "work")
    first = loads.category_stream_load_per_batch(spark, folder, work_dir=work).count()
    more = str(tmp_path / "more")
    _land_csv(spark, ROWS[10:], more, 1)
    for name in os.listdir(more):
        os.replace(f"{more}/{name}", f"{folder}/later-{name}")
        os.utime(f"{folder}/later-{name}", (time.time(), time.time()))
    again = loads.category_stream_load_per_batch(spark, folder, work_dir=work)
    assert first == 10 and again.count() == len(ROWS)


def test_immediate_loads_get_their_own_stamps(spark, tmp_path):
    df = spark.createDataFrame(ROWS[:1], CATEGORY_SCHEMA)
    assert len({load_batch(df, str(tmp_path / "load")) for _ in range(3)}) == 3
