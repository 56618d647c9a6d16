"""Hand-worked answers on ten made-up visits: duplicates, ties of every size, bare sites,
skipped sites and visits without position."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from covermap.operators import ranking, summary
from covermap.plans import summaries
from covermap.sources import tables

import fixtures


def load(spark, folder):
    return tables.sav_records(spark, folder), tables.cell_registry(spark, folder)


@pytest.fixture()
def golden(spark, scratch):
    return fixtures.write_tables(spark, scratch, fixtures.golden_records(),
                                 points=fixtures.square_outline())


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_summary_counts_duplicates_in_stats_but_once_in_presence(spark, golden):
    rows = summary.abundance_and_frequency(*load(spark, golden)).collect()
    assert len(rows) == 24
    got = by_key(rows, "survey_number", "species")
    chara = got[(1, "chara")]
    assert (chara.n, chara["count"], chara.abundance) == (5, 2, 5.0)
    assert chara.relative_coverage == pytest.approx(33.3333333)
    assert got[(1, "ceratophyllum")].abundance == 3.0
    assert (got[(1, "hydrilla")]["count"], got[(1, "hydrilla")].abundance) == (2, 2.0)
    assert got[(2, "ceratophyllum")].relative_coverage == pytest.approx(44.4444444)
    assert got[(2, "najas_marina")]["count"] == 1
    presence = {r.survey_number: r.presence_frequency for r in rows}
    assert presence == {1: 0.75, 2: 1.0, 3: 0.0}
    assert got[(3, "chara")].abundance == 0.0


def test_dominant_highest_and_literal_picks(spark, golden):
    high = by_key(ranking.dominant_species(*load(spark, golden)).collect(), "site", "display_date")
    low = by_key(ranking.dominant_species(*load(spark, golden), pick="lowest").collect(), "site", "display_date")
    expected = {
        ("A", "2020 Jan"): (4, "chara", "ceratophyllum"),
        ("B", "2020 Jan"): (4, "chara", "ceratophyllum"),
        ("A", "2020 Jun"): (3, "chara", "hydrilla"),
        ("B", "2020 Jun"): (8, "ceratophyllum", "utricularia"),
        ("C", "2020 Jun"): (5, "chara", "najas_marina"),
    }
    assert set(high) == set(expected) == set(low)
    for key, (total, top, weakest) in expected.items():
        assert high[key].total_cover == total
        assert high[key].species == top
        assert low[key].species == weakest
    assert (high[("A", "2020 Jan")].x, high[("A", "2020 Jan")].y) == (-80.401, 26.6)


def test_codominant_ties_offsets_and_bare_sites(spark, golden):
    rows = ranking.codominant_species(*load(spark, golden)).collect()
    assert len(rows) == 17
    got = by_key(rows, "site", "display_date", "tie_pos")
    bare = got[("C", "2020 Jan", 1)]
    assert (bare.species, bare.cover, bare.n_tied) == ("chara", None, 1)
    assert got[("A", "2020 Sep", 1)].cover is None
    b_jan = [got[("B", "2020 Jan", i)] for i in (1, 2)]
    assert [(r.species, r.x) for r in b_jan] == [("chara", pytest.approx(-80.409)), ("ceratophyllum", pytest.approx(-80.413))]
    a_jun = [got[("A", "2020 Jun", i)] for i in (1, 2, 3)]
    assert [r.x for r in a_jun] == [pytest.approx(-80.401), pytest.approx(-80.403), pytest.approx(-80.399)]
    b_jun = [got[("B", "2020 Jun", i)] for i in (1, 2, 3, 4)]
    assert [r.species for r in b_jun] == ["ceratophyllum", "najas_guadalupensis", "vallisneria", "utricularia"]
    assert [(round(r.x, 3), round(r.y, 3)) for r in b_jun] == [
        (-80.411, 26.608), (-80.413, 26.61), (-80.411, 26.612), (-80.409, 26.61)]
    c_jun = [got[("C", "2020 Jun", i)] for i in range(1, 6)]
    assert {(r.x, r.y) for r in c_jun} == {(-80.421, 26.62)}
    assert all(r.n_tied == 5 for r in c_jun)


def test_conflicting_rows_fail_the_summary(spark, scratch):
    rows = fixtures.golden_records()
    rows[5]["hydrilla"] = 2.0
    folder = fixtures.write_tables(spark, scratch, rows)
    with pytest.raises((Py4JJavaError, PySparkException)) as err:
        summary.abundance_and_frequency(*load(spark, folder)).collect()
    assert "agree except in tracked covers" in str(err.value)


def test_a_failed_summary_names_all_conflicting_visits(spark, scratch):
    rows = fixtures.golden_records()
    for i, at in enumerate((0, 9)):
        rows.append(dict(rows[at], record_id=9000 + i, chara=3.0, hydrilla=3.0))
    folder = fixtures.write_tables(spark, scratch, rows)
    with pytest.raises(ValueError) as err:
        summaries.abundance_and_frequency(spark, folder)
    for at in (0, 9):
        assert "/".join(str(rows[at][k]) for k in ("region", "site", "survey_number")) in str(err.value)


def test_missing_date_nulls_the_survey_label(spark, scratch):
    rows = fixtures.golden_records()
    rows[0]["date"] = None
    folder = fixtures.write_tables(spark, scratch, rows)
    stats = summary.abundance_and_frequency(*load(spark, folder)).filter("survey_number = 1").collect()
    assert {r.obs_date for r in stats} == {None}
    labels = {r.display_date for r in ranking.codominant_species(*load(spark, folder)).filter(
        "survey_number = 1").collect()}
    assert labels == {None}


def test_surveys_starting_in_one_month_merge(spark, scratch):
    rows = fixtures.golden_records()
    rows[9]["date"] = dt.datetime(2020, 6, 20, tzinfo=dt.timezone.utc)
    folder = fixtures.write_tables(spark, scratch, rows)
    codom = ranking.codominant_species(*load(spark, folder)).collect()
    assert len(codom) == 16
    totals = by_key(ranking.site_total_cover(*load(spark, folder)).collect(), "site", "display_date")
    assert totals[("A", "2020 Jun")].n_visits == 2
