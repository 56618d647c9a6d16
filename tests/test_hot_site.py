"""A site-month holding most rows (made-up visits, all tied) is numbered across several
record-id buckets and still gets one position per pair in species, then record-id order."""

from __future__ import annotations

import datetime as dt

from covermap.operators import ranking
from covermap.sources import tables

import fixtures


def test_hot_site_month_positions(spark, scratch):
    rows = [fixtures.record(rid, "HOT", 1, dt.date(2021, 3, 2), "Visited", 26.6, -80.4, [2, 0, 2, 0, 0, 0, 0, 0])
            for rid in range(100, 200_100, 100)]
    rows += [fixtures.record(7, "COLD", 1, dt.date(2021, 3, 3), "Visited", 26.61, -80.41, [1, 3, 0, 0, 0, 0, 0, 0])]
    folder = fixtures.write_tables(spark, scratch, rows)
    out = ranking.codominant_species(tables.sav_records(spark, folder), tables.cell_registry(spark, folder))
    hot = sorted((r.tie_pos, r.species, r.record_id, r.n_tied) for r in out.filter("site = 'HOT'").collect())
    expected = sorted((s, rid) for s in (0, 2) for rid in range(100, 200_100, 100))
    names = {0: "chara", 2: "hydrilla"}
    assert [(p, s, rid, n) for p, s, rid, n in hot] == [
        (i + 1, names[s], rid, len(expected)) for i, (s, rid) in enumerate(expected)]
    cold = out.filter("site = 'COLD'").collect()
    assert [(r.species, r.n_tied, r.tie_pos) for r in cold] == [("ceratophyllum", 1, 1)]
