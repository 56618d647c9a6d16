"""Wide-to-long and long-to-wide reshapes of the cover columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermap.config import TRACKED_SPECIES
from covermap.functions.columns import tracked_sum


def species_stack(species: tuple[str, ...] = TRACKED_SPECIES, prefix: str = "") -> Column:
    """Generator expression giving (species, species_ord, cover) rows for each wide row.

    ``prefix`` selects columns named ``prefix + species`` (for aggregated wide tables).
    Null covers are kept, so every input row yields one row per species.
    """
    args = []
    for ordinal, name in enumerate(species):
        args += [F.lit(name), F.lit(ordinal), F.col(f"`{prefix}{name}`").cast("double")]
    return F.stack(F.lit(len(species)), *args).alias("species", "species_ord", "cover")


def unpivot_cover(df: DataFrame, keep: list[str], species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """One row per input row and tracked species: ``keep`` columns plus species, its column
    position and the cover as given."""
    return df.select(*keep, species_stack(species))


def stack_aggregates(df: DataFrame, keys: list[str], measures: list[str],
                     species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Unpivot a wide aggregate with columns ``{measure}__{species}`` into one row per key and
    species with one column per measure.

    Aggregating wide and unpivoting the small result keeps the eightfold fan-out out of the
    shuffle.
    """
    args = []
    for ordinal, name in enumerate(species):
        args += [F.lit(name), F.lit(ordinal)] + [F.col(f"`{m}__{name}`") for m in measures]
    gen = F.stack(F.lit(len(species)), *args).alias("species", "species_ord", *measures)
    return df.select(*keys, gen)


def pivot_cover(long: DataFrame, keys: list[str], species: tuple[str, ...] = TRACKED_SPECIES) -> DataFrame:
    """Long rows back to one wide row per ``keys``; the inverse of :func:`unpivot_cover`.

    Fails when one key carries two different covers for a species instead of picking one.
    """
    aggs, bad = [], None
    for name in species:
        this = F.col("species") == name
        c = F.when(this, F.col("cover"))
        n_rows = F.count(F.when(this, F.lit(1)))
        n_null = F.count(F.when(this & F.col("cover").isNull(), F.lit(1)))
        lo, hi = F.min(c), F.max(c)
        aggs += [lo.alias(name), hi.alias(f"__hi_{name}"), n_rows.alias(f"__n_{name}"),
                 n_null.alias(f"__z_{name}")]
        conflict = (F.col(name) != F.col(f"__hi_{name}")) | (
            (F.col(f"__z_{name}") > 0) & (F.col(f"__z_{name}") < F.col(f"__n_{name}")))
        bad = conflict if bad is None else bad | conflict
    wide = long.groupBy(*keys).agg(*aggs)
    msg = F.concat(F.lit("conflicting covers for "), F.to_json(F.struct(*[F.col(k) for k in keys])))
    checked = wide.filter(F.when(F.coalesce(bad, F.lit(False)), F.raise_error(msg)).otherwise(F.lit(True)))
    return checked.select(*keys, *species)


def presence_flag(species: tuple[str, ...] = TRACKED_SPECIES) -> Column:
    """1 when the zero-filled tracked covers sum above 0, else 0."""
    return F.when(tracked_sum(species) > 0, F.lit(1)).otherwise(F.lit(0))
