"""CSV deliveries: record splitting, latest delivery per path, raw ids and
reruns that load nothing twice. All CSV text built here is made up for the
tests, malformed records included."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pyarrow as pa

from starmart import schema as S

HEADER = ",".join(S.CSV_FIELDS)


def _record(i: int, name: str = "Aster") -> list[str]:
    vals = [str(i), name] + [f"v{j}" for j in range(29)]
    return vals


def test_stage_files_from_a_folder(spark, scratch):
    from starmart.sources.csv_files import stage_catalogue_files

    # Made-up records: a quoted comma, an embedded newline, a quoted empty
    # field and one record with too many fields.
    good_1 = _record(1, '"Zed, the ""first"""')
    good_2 = _record(2, '"two\nlines"')
    good_2[3] = '""'
    bad = _record(3) + ["extra"]
    text = "\n".join([HEADER, ",".join(good_1), ",".join(good_2), ",".join(bad)]) + "\n"
    folder = f"{scratch}/files"
    import os

    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w", encoding="utf-8") as f:
        f.write(text)
    staged, rejected = stage_catalogue_files(spark, folder, first_id=10)
    rows = staged.orderBy("raw_id").collect()
    assert [r["raw_id"] for r in rows] == [10, 11]
    assert rows[0]["name"] == 'Zed, the "first"' and rows[1]["name"] == "two\nlines"
    assert rows[1]["type_2"] == "" and rows[0]["base_experience"] == "v11"
    assert rejected.count() == 1
