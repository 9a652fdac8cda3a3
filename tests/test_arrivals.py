"""Late rows of a topic that arrives file by file."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from streamforge.plans.arrivals import late_row_counts

# Made-up message times of five batches, in minutes after noon.  From the third batch on, a row is late if it is more
# than an hour before the largest time of all batches but the last one: before 0, 140 and 140 minutes.
BATCHES = [[60, 10], [200, -100], [0, -1], [139, 140, 500], [139, 139, 141]]
LATE = 1 + 1 + 2


def _land(folder: str, number: int) -> None:
    noon = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    times = pa.array([noon + dt.timedelta(minutes=m) for m in BATCHES[number]], pa.timestamp("us", "UTC"))
    n = len(times)
    columns = {
        "key": pa.nulls(n, pa.binary()), "value": pa.nulls(n, pa.binary()), "topic": pa.array(["notes"] * n),
        "partition": pa.array([0] * n, pa.int32()), "offset": pa.array(range(n), pa.int64()),
        "timestamp": times, "timestampType": pa.array([0] * n, pa.int32()),
    }
    path = f"{folder}/batch-{number}.parquet"
    pq.write_table(pa.table(columns), path)
    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


@pytest.mark.parametrize("stops", [[5], [3, 5], [1, 2, 3, 4, 5]])
def test_restarts_change_no_count(spark, tmp_path, stops):
    landing, landed = str(tmp_path / "landing"), 0
    os.makedirs(landing)
    for stop in stops:
        for number in range(landed, stop):
            _land(landing, number)
        landed = stop
        counts = late_row_counts(spark, landing, work_dir=str(tmp_path / "work")).first()
    assert tuple(counts) == (sum(map(len, BATCHES)) - LATE, LATE)
