"""Change over time: survey-to-survey frequency changes, species turnover at sites,
dominance history, trends, and tallies of the dominance maps.

Every window here runs over an aggregate that is already small per partition key (at most
one row per survey, month or species), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermap.config import TRACKED_SPECIES
from covermap.operators.clean import visited_rows
from covermap.operators.ranking import GROUP, labelled_sites
from covermap.operators.summary import species_statistics


def species_frequency_change(records: DataFrame, registry: DataFrame,
                             species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Each species' frequency per survey next to the region's previous survey."""
    rows = visited_rows(records, registry, ["region", "survey_number", "date", *species]).filter(
        F.col("survey_number").isNotNull())
    stats = species_statistics(rows, ["region", "survey_number"], species)
    prev = Window.partitionBy("region", "species").orderBy("survey_number")
    return stats.select(
        "region", "survey_number", "species", "frequency",
        F.lag("survey_number").over(prev).alias("prev_survey_number"),
        F.lag("frequency").over(prev).alias("prev_frequency"),
    ).withColumn("delta", F.col("frequency") - F.col("prev_frequency"))


def _has_bit(mask: Column, bit: Column) -> Column:
    return mask.bitwiseAND(F.pow(F.lit(2), bit).cast("int")) != 0


def _species_names(mask: str, species: tuple[str, ...]) -> Column:
    names = F.array(*[F.lit(s) for s in species])
    return F.filter(names, lambda _, i: _has_bit(F.col(mask), i))


def site_species_turnover(records: DataFrame, registry: DataFrame,
                          species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Species gained and lost at each site between consecutive surveys with rows.

    Presence per site and survey is a bit mask (bit i for species i), combined with
    ``bit_or``; gains and losses are bit operations on consecutive masks.
    """
    rows = visited_rows(records, registry, ["region", "site", "survey_number", *species]).filter(
        F.col("site").isNotNull() & F.col("survey_number").isNotNull())
    row_mask = F.lit(0)
    for i, s in enumerate(species):
        row_mask = row_mask.bitwiseOR(F.when(F.col(s) > 0, F.lit(1 << i)).otherwise(F.lit(0)))
    masks = rows.groupBy("region", "site", "survey_number").agg(F.bit_or(row_mask).alias("mask"))
    prev = Window.partitionBy("region", "site").orderBy("survey_number")
    seq = masks.withColumns({
        "prev_survey_number": F.lag("survey_number").over(prev),
        "prev_mask": F.lag("mask").over(prev),
    }).filter(F.col("prev_survey_number").isNotNull())
    gained = F.col("mask").bitwiseAND(F.bitwise_not("prev_mask"))
    lost = F.col("prev_mask").bitwiseAND(F.bitwise_not("mask"))
    seq = seq.withColumns({"__g": gained, "__l": lost})
    return seq.select(
        "region", "site", "survey_number", "prev_survey_number",
        F.bit_count("mask").cast("int").alias("n_present"),
        F.bit_count("__g").cast("int").alias("gained"),
        F.bit_count("__l").cast("int").alias("lost"),
        _species_names("__g", species).alias("gained_species"),
        _species_names("__l", species).alias("lost_species"),
    )


def site_dominance_history(records: DataFrame, registry: DataFrame,
                           species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Each located site's dominant species month by month (null for a bare month) and
    whether it changed since the site's previous month."""
    rows = labelled_sites(records, registry, species, with_first_date=True).filter(
        F.col("first_date").isNotNull())
    cands = [F.when(F.col(s).isNotNull() & (F.col(s) != 0),
                    F.struct(F.col(s).alias("cover"), F.lit(-i).alias("neg_ord"),
                             (-F.col("record_id")).alias("neg_rid"), F.lit(s).alias("species")))
             for i, s in enumerate(species)]
    months = rows.groupBy(*GROUP).agg(
        F.max(F.greatest(*cands)).alias("__p"),
        F.trunc(F.min("first_date"), "month").alias("month_start"),
    ).select(*GROUP, "month_start", F.col("__p.species").alias("species"))
    prev = Window.partitionBy("region", "site").orderBy("month_start")
    out = months.withColumns({
        "prev_species": F.lag("species").over(prev),
        "__n": F.row_number().over(prev),
    })
    changed = F.when(F.col("__n") > 1, ~F.col("species").eqNullSafe(F.col("prev_species")))
    return out.select(*GROUP, "month_start", "species", "prev_species", changed.alias("changed"))


def site_cover_change(records: DataFrame, registry: DataFrame,
                      species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Total tracked cover of each located site per display month next to the site's previous
    month, to spot sites that lost or gained vegetation. Surveys without a first date are left
    out; a site's first month has null previous values."""
    rows = labelled_sites(records, registry, species, with_first_date=True).filter(
        F.col("first_date").isNotNull())
    total = F.lit(0.0)
    for s in species:
        total = total + F.coalesce(F.col(s), F.lit(0.0))
    months = rows.groupBy(*GROUP).agg(
        F.sum(total).alias("total_cover"), F.trunc(F.min("first_date"), "month").alias("month_start"))
    prev = Window.partitionBy("region", "site").orderBy("month_start")
    return months.select(
        *GROUP, "month_start", "total_cover",
        F.lag("display_date").over(prev).alias("prev_display_date"),
        F.lag("total_cover").over(prev).alias("prev_total_cover"),
    ).withColumn("change", F.col("total_cover") - F.col("prev_total_cover"))


def frequency_trend(stats: DataFrame, epoch: str = "2000-01-01") -> DataFrame:
    """Least-squares line of frequency on time (years since ``epoch``) per region and species;
    slope and intercept are null when every survey has the same date."""
    rows = stats.filter(F.col("survey_number").isNotNull() & F.col("obs_date").isNotNull()).withColumn(
        "t", F.datediff(F.col("obs_date"), F.lit(epoch).cast("date")) / F.lit(365.25))
    agg = rows.groupBy("region", "species").agg(
        F.count(F.lit(1)).alias("n_surveys"),
        F.covar_pop("t", "frequency").alias("__cov"),
        F.var_pop("t").alias("__var"),
        F.avg("t").alias("__mt"),
        F.avg("frequency").alias("__mf"),
        F.min("t").alias("__t0"),
        F.max("t").alias("__t1"),
    ).filter(F.col("n_surveys") >= 2)
    flat = F.col("__t0") == F.col("__t1")
    slope = F.when(~flat, F.col("__cov") / F.col("__var"))
    return agg.select(
        "region", "species", "n_surveys", slope.alias("slope_per_year"),
        F.when(~flat, F.col("__mf") - slope * F.col("__mt")).alias("intercept"))


def dominant_species_counts(dominant: DataFrame) -> DataFrame:
    """Sites each species dominates per region and month, and its share of the month."""
    counts = dominant.groupBy("region", "display_date", "species").agg(F.count(F.lit(1)).alias("n_sites"))
    month = Window.partitionBy("region", "display_date")
    return counts.withColumn("share", F.col("n_sites") / F.sum("n_sites").over(month))


def codominant_pairs(codominant: DataFrame, species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """How often two species share the lead at a site and month, per region.

    Each site-month's set of leaders is a bit mask; sets are counted per distinct mask (at
    most 2^8 per region) before pairs are listed, so the pair expansion is bounded by the
    species count, not by the number of sites. Leading covers may stand for the codominant rows.
    """
    ordinal = {s: i for i, s in enumerate(species)}
    ords = F.create_map(*[x for s, i in ordinal.items() for x in (F.lit(s), F.lit(i))])
    bit = F.col("leaders") if "leaders" in codominant.columns else F.pow(F.lit(2), ords[F.col("species")]).cast("int")
    drawn = codominant.filter(F.col("cover").isNotNull()).withColumn("__bit", bit)
    masks = drawn.groupBy(*GROUP).agg(F.bit_or("__bit").alias("mask"))
    per_mask = masks.groupBy("region", "mask").agg(F.count(F.lit(1)).alias("n"))
    pair_list = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"))
                          for a in range(len(species)) for b in range(a + 1, len(species))])
    pairs = per_mask.select("region", "mask", "n", F.explode(pair_list).alias("p")).filter(
        _has_bit(F.col("mask"), F.col("p.a")) & _has_bit(F.col("mask"), F.col("p.b")))
    pair_counts = pairs.groupBy("region", F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(
        F.sum("n").alias("n_groups"))
    singles = per_mask.select("region", "mask", "n", F.explode(F.sequence(F.lit(0), F.lit(len(species) - 1))).alias("a"))
    single_counts = singles.filter(_has_bit(F.col("mask"), F.col("a"))).groupBy("region", "a").agg(
        F.sum("n").alias("n_groups_a"))
    names = F.array(*[F.lit(s) for s in species])
    out = pair_counts.join(single_counts, ["region", "a"])
    return out.select(
        "region", F.element_at(names, F.col("a") + 1).alias("species_a"),
        F.element_at(names, F.col("b") + 1).alias("species_b"),
        F.col("n_groups").cast("long").alias("n_groups"), F.col("n_groups_a").cast("long").alias("n_groups_a"))


__all__ = [
    "codominant_pairs",
    "dominant_species_counts",
    "frequency_trend",
    "site_cover_change",
    "site_dominance_history",
    "site_species_turnover",
    "species_frequency_change",
]
