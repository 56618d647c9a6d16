"""Small hand-built survey tables written as Parquet, for tests with known answers.

Every row here is made up for the tests; the values exercise ties, bare sites, duplicated
visits, missing positions and skipped sites.
"""

from __future__ import annotations

import datetime as dt
import os

from covermap.config import OTHER_TAXA, TRACKED_SPECIES
from covermap.sources import tables

UTC = dt.timezone.utc


def record(record_id, site, survey, day, status, lat, lon, covers, region="STA1W_3", **extra):
    """One sheet row; ``covers`` are the eight tracked covers in column order."""
    row = {c.name: None for c in tables.SAV_RECORDS_SCHEMA.fields}
    row.update(
        record_id=record_id, source_file=extra.pop("source_file", "sav_test_r1.xlsx"),
        file_row=extra.pop("file_row", record_id + 1),
        loaded_at=extra.pop("loaded_at", dt.datetime(2021, 1, 1, tzinfo=UTC)),
        date=None if day is None else dt.datetime.combine(day, dt.time(9, 30), tzinfo=UTC),
        region=region, site=site, survey_number=survey, sav_status=status,
        lat_dd=None if lat is None else str(lat), long_dd=None if lon is None else str(lon),
    )
    for name, value in zip(TRACKED_SPECIES, covers):
        row[name] = None if value is None else float(value)
    for name in OTHER_TAXA:
        row[name] = 0.0
    row.update(extra)
    return row


D = dt.date


def golden_records():
    """Ten visits of one region: ties of every size, a bare site, a null status, a skipped
    site, a duplicated visit without position and a wholly bare survey."""
    return [
        record(1, "A", 1, D(2020, 1, 31), "Visited", 26.6003, -80.4007, [3, 1, 0, 0, 0, 0, 0, 0]),
        record(2, "B", 1, D(2020, 2, 1), None, 26.6103, -80.4107, [2, 2, 0, 0, 0, 0, 0, 0]),
        record(3, "C", 1, D(2020, 2, 1), "Visited", 26.6203, -80.4207, [0, None, 0, 0, 0, 0, 0, 0]),
        record(4, "D", 1, D(2020, 1, 30), "NOT visited (dry)", 26.6303, -80.4307, [3, 3, 3, 0, 0, 0, 0, 0]),
        record(5, "E", 1, D(2020, 2, 1), "Visited", None, None, [0, 0, 1, 0, 0, 0, 0, 0]),
        record(6, "E", 1, D(2020, 2, 1), "Visited", None, None, [0, 0, 1, 0, 0, 0, 0, 0], file_row=5),
        record(7, "A", 2, D(2020, 6, 10), "Visited", 26.6003, -80.4007, [1, 1, 1, 0, 0, 0, 0, 0]),
        record(8, "B", 2, D(2020, 6, 10), "Visited", 26.6103, -80.4107, [0, 2, 0, 2, 0, 0, 2, 2]),
        record(9, "C", 2, D(2020, 6, 11), "Visited", 26.6203, -80.4207, [1, 1, 1, 1, 1, 0, 0, 0]),
        record(10, "A", 3, D(2020, 9, 1), "Visited", 26.6003, -80.4007, [0, 0, 0, 0, 0, 0, 0, 0]),
    ]


def registry_rows(regions=("STA1W_3",)):
    return [{"region": r, "layer": f"{r}_11", "display_name": r.replace("STA1W_", "STA-1W C")} for r in regions]


def square_outline(layer="STA1W_3_11", x0=-80.43, y0=26.59, size=0.04):
    """A closed five-vertex ring (last vertex repeats the first)."""
    corners = [(x0, y0), (x0 + size, y0), (x0 + size, y0 + size), (x0, y0 + size), (x0, y0)]
    return [{"point_id": i, "layer": layer, "piece": 1, "point_order": i + 1, "long": x, "lat": y, "hole": False}
            for i, (x, y) in enumerate(corners)]


def write_tables(spark, folder, records, registry=None, points=None, shapes=None, uploads=None):
    """Write the given rows as the landed tables in ``folder``; return the folder."""
    os.makedirs(folder, exist_ok=True)
    content = {
        "sav_records": records,
        "cell_registry": registry if registry is not None else registry_rows(),
        "outline_points": points if points is not None else [],
        "cell_shapes": shapes if shapes is not None else [],
        "workbook_files": uploads if uploads is not None else [],
    }
    for name, rows in content.items():
        schema = tables.SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            tables.table_path(folder, name))
    return folder
