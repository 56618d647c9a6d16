"""Ranking species at each located site and display month.

Sites are grouped by their survey's display month, not by survey: two surveys that start in
the same month merge into one group. Picks are expressed as aggregates over ordered structs
(``max(struct(cover, -species_ord, -record_id, payload))``), which Spark combines map-side,
so a site or month holding a large share of the rows never reaches a single task as raw
rows. Windows only run over small per-group summaries or over the tied leaders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermap.config import MAP_DIGITS, TIE_OFFSET, TRACKED_SPECIES
from covermap.functions.columns import map_coordinate, min_if_complete, month_label, utc_date
from covermap.operators.clean import located_rows
from covermap.operators.reshape import unpivot_cover

GROUP = ["region", "site", "display_date"]
SURVEY = ["region", "survey_number"]
LOCATED_COLUMNS = ["region", "site", "survey_number", "date", "lat_dd", "long_dd"]


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating nulls as equal; keeps the left key columns once."""
    renamed = right.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__k_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__k_{k}" for k in keys])


def survey_display_dates(located: DataFrame) -> DataFrame:
    """Per region and survey (null is a survey): first_date, the earliest UTC date of the
    kept rows (null if any is null), its 'yyyy Mon' display_date, and n_rows."""
    return (
        located.groupBy(*SURVEY)
        .agg(min_if_complete(utc_date("date")).alias("first_date"), F.count(F.lit(1)).alias("n_rows"))
        .withColumn("display_date", month_label("first_date"))
    )


def labelled_sites(records: DataFrame, registry: DataFrame,
                   species: tuple[str, ...] = TRACKED_SPECIES, with_first_date: bool = False) -> DataFrame:
    """Located visited rows of registered regions, each record once, with their survey's
    display month and map coordinates ``x``, ``y``.

    The survey's first date is an aggregate joined back (one row per survey, broadcast at
    runtime when small) rather than a window, so a large survey is not held in one task.
    """
    located = located_rows(records, registry, LOCATED_COLUMNS + list(species))
    extra = ["first_date"] if with_first_date else []
    dates = survey_display_dates(located).select(*SURVEY, "display_date", *extra)
    return join_on(located, dates, SURVEY).withColumns(
        {"x": map_coordinate("long_dd", MAP_DIGITS), "y": map_coordinate("lat_dd", MAP_DIGITS)}
    )


def _row_total(species: tuple[str, ...]) -> Column:
    total = F.lit(0.0)
    for s in species:
        total = total + F.coalesce(F.col(s), F.lit(0.0))
    return total


def _candidate(name: str, ordinal: int, payload: list[str]) -> Column:
    """Ordered struct for one (row, species) candidate: non-null, non-zero covers only."""
    c = F.col(name)
    fields = [c.alias("cover"), F.lit(-ordinal).alias("neg_ord"), (-F.col("record_id")).alias("neg_rid"),
              F.lit(name).alias("species"), F.col("record_id")] + [F.col(p) for p in payload]
    return F.when(c.isNotNull() & (c != 0), F.struct(*fields))


def _row_pick(species: tuple[str, ...], payload: list[str], lowest: bool) -> Column:
    """The row's best candidate. With ``(cover, -species_ord, -record_id)`` leading the
    struct, the greatest is the highest cover, earlier species, lower record_id; the least is
    the lowest cover, later species, higher record_id."""
    cands = [_candidate(s, i, payload) for i, s in enumerate(species)]
    return F.least(*cands) if lowest else F.greatest(*cands)


def dominant_species(records: DataFrame, registry: DataFrame, pick: str = "highest",
                     species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """One row per located site and display month with a non-zero cover.

    ``pick="highest"`` takes the highest cover, ties to the earlier species and then the lower
    record_id. ``pick="lowest"`` gives the weakest-cover pick some maps were drawn with: the
    lowest non-zero cover, ties to the later species and then the higher record_id.
    """
    return dominant_of_sites(labelled_sites(records, registry, species), pick, species)


def dominant_of_sites(rows: DataFrame, pick: str = "highest", species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """:func:`dominant_species` of the rows of :func:`labelled_sites`."""
    if pick not in ("highest", "lowest"):
        raise ValueError("pick must be 'highest' or 'lowest'")
    lowest = pick == "lowest"
    payload = ["survey_number", "x", "y"]
    picked = rows.withColumn("__pick", _row_pick(species, payload, lowest)).withColumn(
        "__total", _row_total(species))
    agg = F.min("__pick") if lowest else F.max("__pick")
    grouped = picked.groupBy(*GROUP).agg(agg.alias("p"), F.sum("__total").alias("total_cover"))
    return grouped.filter(F.col("p").isNotNull()).select(
        *GROUP,
        F.col("p.survey_number").alias("survey_number"),
        F.col("p.record_id").alias("record_id"),
        F.col("p.species").alias("species"),
        F.col("p.cover").alias("cover"),
        "total_cover",
        F.col("p.x").alias("x"),
        F.col("p.y").alias("y"),
    )


SITE_SURVEY = ["region", "site", "survey_number"]


def site_survey_partials(located: DataFrame, pick: str = "highest",
                         species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Mergeable per (region, site, survey) parts of the dominant pick: the best candidate,
    total cover, rows, dated rows and earliest UTC date. ``located`` holds deduplicated,
    located rows of registered regions (raw columns)."""
    lowest = pick == "lowest"
    rows = located.withColumns({"x": map_coordinate("long_dd", MAP_DIGITS), "y": map_coordinate("lat_dd", MAP_DIGITS)})
    best = _row_pick(species, ["survey_number", "x", "y"], lowest)
    agg = F.min(best) if lowest else F.max(best)
    return rows.groupBy(*SITE_SURVEY).agg(
        agg.alias("pick"), F.sum(_row_total(species)).alias("total"), F.count(F.lit(1)).alias("n_rows"),
        F.count("date").alias("n_dates"), F.min(utc_date("date")).alias("first_date"))


def dominant_from_partials(partials: DataFrame, pick: str = "highest") -> DataFrame:
    """Dominant species per site and display month from :func:`site_survey_partials`."""
    lowest = pick == "lowest"
    surveys = partials.groupBy(*SURVEY).agg(
        F.when(F.sum("n_dates") == F.sum("n_rows"), F.min("first_date")).alias("first_date"))
    labels = surveys.select(*SURVEY, month_label("first_date").alias("display_date"))
    labelled = join_on(partials, labels, SURVEY)
    agg = F.min("pick") if lowest else F.max("pick")
    grouped = labelled.groupBy(*GROUP).agg(agg.alias("p"), F.sum("total").alias("total_cover"))
    return grouped.filter(F.col("p").isNotNull()).select(
        *GROUP,
        F.col("p.survey_number").alias("survey_number"),
        F.col("p.record_id").alias("record_id"),
        F.col("p.species").alias("species"),
        F.col("p.cover").alias("cover"),
        "total_cover",
        F.col("p.x").alias("x"),
        F.col("p.y").alias("y"),
    )


def tie_offsets(x: Column, y: Column, n: Column, pos: Column, step: float = TIE_OFFSET) -> tuple[Column, Column]:
    """Move two to four tied species apart on the map; other counts stay in place.

    2 tied: 1st x+, 2nd x-. 3 tied: 2nd x-, 3rd x+. 4 tied: 1st y-, 2nd x-, 3rd y+, 4th x+.
    """
    s = F.lit(step)
    new_x = (
        F.when((n == 2) & (pos == 1), x + s)
        .when((n == 2) & (pos == 2), x - s)
        .when((n == 3) & (pos == 2), x - s)
        .when((n == 3) & (pos == 3), x + s)
        .when((n == 4) & (pos == 2), x - s)
        .when((n == 4) & (pos == 4), x + s)
        .otherwise(x)
    )
    new_y = F.when((n == 4) & (pos == 1), y - s).when((n == 4) & (pos == 3), y + s).otherwise(y)
    return new_x, new_y


def ordered_positions(pairs: DataFrame, group: list[str], bits: int = 16) -> DataFrame:
    """Add ``tie_pos`` (1-based position in (species_ord, record_id) order within ``group``)
    and ``n_tied`` (rows in the group) without a window over a whole group.

    Rows are bucketed by ``record_id >> bits``; counts per (group, species, bucket) give each
    bucket's offset through a window over those counts, and a row's position inside its
    bucket comes from a window over at most ``2**bits`` rows. A group holding a large share
    of all rows is thus spread over many tasks.
    """
    keyed = pairs.withColumn("__b", F.shiftright("record_id", bits))
    counts = keyed.groupBy(*group, "species_ord", "__b").agg(F.count(F.lit(1)).alias("__n"))
    in_group = Window.partitionBy(*group)
    before = in_group.orderBy("species_ord", "__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group, "species_ord", "__b",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"),
        F.sum("__n").over(in_group).alias("n_tied"),
    )
    placed = join_on(keyed, offsets, group + ["species_ord", "__b"])
    inside = Window.partitionBy(*group, "species_ord", "__b").orderBy("record_id")
    return placed.withColumn("tie_pos", (F.col("__before") + F.row_number().over(inside)).cast("int")).drop(
        "__b", "__before")


def codominant_species(records: DataFrame, registry: DataFrame,
                       species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """All (row, species) pairs tied for the top non-zero cover at each located site and
    display month, with the tie count, the tie position (species order, then record_id) and
    map coordinates moved apart for two to four ties. A site-month with no non-zero cover
    keeps only its first pair (first species, lowest record_id) with a null cover.

    One hash aggregate per site-month (top cover, total, lowest record_id) is joined back to
    the rows once; tie positions come from :func:`ordered_positions`.
    """
    return codominant_of_sites(labelled_sites(records, registry, species), species)


def codominant_of_sites(rows: DataFrame, species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """:func:`codominant_species` of the rows of :func:`labelled_sites`."""
    row_top = F.greatest(*[F.when(F.col(s) != 0, F.col(s)) for s in species])
    groups = rows.groupBy(*GROUP).agg(
        F.max(row_top).alias("top"),
        F.sum(_row_total(species)).alias("total_cover"),
        F.min("record_id").alias("first_rid"),
    )
    joined = join_on(rows, groups, GROUP)
    keep = GROUP + ["record_id", "survey_number", "x", "y", "top", "total_cover", "first_rid"]
    pairs = unpivot_cover(joined, keep, species)
    bare_first = F.col("top").isNull() & (F.col("record_id") == F.col("first_rid")) & (F.col("species_ord") == 0)
    kept = pairs.filter((F.col("cover") == F.col("top")) | bare_first).withColumn(
        "cover", F.when(F.col("top").isNotNull(), F.col("cover")))
    kept = ordered_positions(kept, GROUP)
    new_x, new_y = tie_offsets(F.col("x"), F.col("y"), F.col("n_tied"), F.col("tie_pos"))
    return kept.select(
        *GROUP, "survey_number", "record_id", "species", "cover", "total_cover",
        new_x.alias("x"), new_y.alias("y"), F.col("n_tied").cast("long").alias("n_tied"),
        F.col("tie_pos").cast("int").alias("tie_pos"),
    )


def leading_covers(records: DataFrame, registry: DataFrame,
                   species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Who leads each located site and display month, without a row for each tied pair: per
    survey, the top non-zero ``cover``, the ``leaders`` (bit i for the i-th species) and
    ``n_leaders``, the number of (row, species) pairs that :func:`codominant_species` lists.

    Rows are summed up per survey and cover first, so the window sees a few rows of each
    site-month and nothing is joined back.
    """
    return leading_covers_of_sites(labelled_sites(records, registry, species), species)


def leading_covers_of_sites(rows: DataFrame, species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """:func:`leading_covers` of the rows of :func:`labelled_sites`."""
    row_top = F.greatest(*[F.when(F.col(s) != 0, F.col(s)) for s in species])
    rows = rows.withColumn("cover", row_top)
    leads = [F.coalesce((F.col(s) == F.col("cover")).cast("int"), F.lit(0)) for s in species]
    bits = [F.shiftleft(lead, i) for i, lead in enumerate(leads)]
    covers = rows.groupBy(*GROUP, "survey_number", "cover").agg(
        F.bit_or(reduce(Column.__add__, bits)).alias("leaders"),
        F.sum(reduce(Column.__add__, leads)).alias("n_leaders"),
        F.min("record_id").alias("__first"),
    )
    site_month = Window.partitionBy(*GROUP)
    ranked = covers.withColumns({"__top": F.max("cover").over(site_month), "__lowest": F.min("__first").over(site_month)})
    bare_first = F.col("__top").isNull() & (F.col("__first") == F.col("__lowest"))
    return ranked.filter((F.col("cover") == F.col("__top")) | bare_first).select(
        *GROUP, "survey_number", "cover", "leaders",
        F.when(F.col("cover").isNull(), F.lit(1)).otherwise(F.col("n_leaders")).alias("n_leaders"))


def top_species_per_site(records: DataFrame, registry: DataFrame, depth: int = 3,
                         species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Candidates (non-null, non-zero covers) whose competition rank by descending cover is
    at most ``depth`` at their site and display month, ties included.

    Ranks come from per-group counts of each distinct cover value, a small table, so the
    window never sees the raw candidates.
    """
    rows = labelled_sites(records, registry, species)
    cands = unpivot_cover(rows, GROUP + ["record_id"], species).filter(
        F.col("cover").isNotNull() & (F.col("cover") != 0))
    counts = cands.groupBy(*GROUP, "cover").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.partitionBy(*GROUP).orderBy(F.col("cover").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = counts.withColumn("rank", (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).cast("int"))
    kept = ranked.filter(F.col("rank") <= depth).select(*GROUP, "cover", "rank")
    return join_on(cands, kept, GROUP + ["cover"]).select(
        *GROUP, "record_id", "species", "cover", "rank")


def site_total_cover(records: DataFrame, registry: DataFrame,
                     species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Total tracked cover and visit count per located site and display month."""
    rows = labelled_sites(records, registry, species)
    return rows.groupBy(*GROUP).agg(
        F.sum(_row_total(species)).alias("total_cover"), F.count(F.lit(1)).alias("n_visits"))
