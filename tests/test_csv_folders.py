"""Tests for folders of plain CSV files. The malformed lines are synthetic test data."""

from __future__ import annotations

import pytest
from kilohour.quality.inference import infer_schemas
from kilohour.sources.tables import Table

TIMES = [f"2024-03-31 0{hour}:00:00+01:00" for hour in range(4)]
FILES = {
    "energy_7_day_9.csv": (
        f"\n \r\ntime,price day ahead,price actual\r\n{TIMES[0]},1,10\r\n\r\n"
        f"{TIMES[1]},1,234.5,50\r\n{TIMES[2]}, -2 ,NA\r\n"
    ),
    "energy_7_day_10.csv": f"price actual, time\n99,{TIMES[0]}\nprice actual, time\n40.0",
    "weather_-3_day_1.csv": f'dt_iso,city_name,temp_min,temp_max\n{TIMES[1]},"A, B",280,"290"\n',
    "weather_4_day_2.csv": "dt_iso,sky\n",
    "energy_4_day_3.csv": "",
}


@pytest.fixture
def csv_dir(tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    for name, text in FILES.items():
        (folder / name).write_bytes(text.encode())
    return folder


def test_types_are_inferred_from_all_values(spark, csv_dir):
    assert sorted(infer_schemas(spark, str(csv_dir)).drop("file_name").collect()) == [
        (1, 1, "dt_iso", "string", 1, 0, 1),
        (1, 2, "city_name", "string", 1, 0, 1),
        (1, 3, "temp_min", "bigint", 1, 0, 0),
        (1, 4, "temp_max", "bigint", 1, 0, 0),
        (2, 1, "dt_iso", "string", 0, 0, 0),
        (2, 2, "sky", "string", 0, 0, 0),
        (9, 1, "time", "string", 2, 0, 2),
        (9, 2, "price_day_ahead", "bigint", 2, 0, 0),
        (9, 3, "price_actual", "double", 2, 1, 0),
        (10, 1, "price_actual", "string", 3, 0, 1),
        (10, 2, "time", "string", 3, 1, 2),
    ]
