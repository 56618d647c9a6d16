"""Fixed vocabulary of the survey data: column names, species, scores and map constants.

Everything that a job needs to agree on with the field sheets lives here, so that jobs take
their species list, score range and rounding from one place instead of repeating literals.
"""

from __future__ import annotations

from dataclasses import dataclass

# The eight tracked species, in sheet column order. The position is the species' ordinal and
# breaks ties between equal covers (earlier species first).
TRACKED_SPECIES: tuple[str, ...] = (
    "chara",
    "ceratophyllum",
    "hydrilla",
    "najas_guadalupensis",
    "najas_marina",
    "potamogeton",
    "vallisneria",
    "utricularia",
)

# Other taxa scored on the sheet but not drawn on the figures, in sheet column order.
OTHER_TAXA: tuple[str, ...] = (
    "filamentous_algae",
    "nymphaea",
    "pistia",
    "eichhornia",
    "typha",
    "ludwigia",
)

# Cover scores that a field crew may enter; anything else is out of range.
VALID_SCORES: tuple[float, ...] = (0.0, 1.0, 2.0, 3.0)
MAX_SCORE = 3.0

# Status text that marks a skipped site, matched case-insensitively as a substring.
NOT_VISITED_PHRASE = "not visited"

# Text that the sheets use for a missing coordinate.
NULL_COORDINATE = "<Null>"

# Display-label rewrites for region codes, applied in this order, each to its first match only.
REGION_LABEL_REWRITES: tuple[tuple[str, str], ...] = (
    ("_", " C"),
    ("A1", "A-1"),
    ("A2", "A-2"),
    ("A34", "A-34"),
    ("A5", "A-56"),
)

# Map placement: coordinates are rounded to this many decimals, and tied species are moved
# apart by this step (degrees).
MAP_DIGITS = 3
TIE_OFFSET = 0.002

# Figure titles, keyed by figure name. The double spaces are part of the titles.
FIGURE_TITLES = {
    "Abundance": "SAV Abundance by Species in  ",
    "Frequency": "SAV Frequency by Species in ",
    "Frequency_with_total_SAV": "SAV Frequency by Species in ",
    "Relative_SAV": "Relative SAV Coverage by Species in  ",
    "SAV_Over_Time": "Dominant SAV Over Time in  ",
    "Total_SAV_Over_Time": "Vegetation Over Time in  ",
}
FIGURES: tuple[str, ...] = tuple(FIGURE_TITLES)

# Columns that identify a landed row rather than describe the visit; content comparisons
# (repeated rows, conflicting rows) leave them out.
LANDING_COLUMNS: tuple[str, ...] = ("record_id", "file_row", "loaded_at")

# Visit key of the current-visit table.
VISIT_KEY: tuple[str, ...] = ("region", "site", "survey_number")

# Rows landing more than this many days after the visit are late.
LATE_DAYS = 60

# Mean Earth radius (IUGG), metres, for great-circle distances.
EARTH_RADIUS_M = 6371008.8


@dataclass(frozen=True)
class TransverseMercator:
    """A transverse Mercator grid in feet on an ellipsoid.

    The defaults are the Florida East State Plane zone (NAD83 HARN, US survey feet), in which
    the cell outline shapefiles are stored.
    """

    semi_major_m: float = 6378137.0
    inverse_flattening: float = 298.257222101
    central_meridian: float = -81.0
    origin_latitude: float = 24.333333333333333
    scale: float = 0.9999411764705882
    false_easting_ft: float = 656166.6666666665
    false_northing_ft: float = 0.0
    metres_per_unit: float = 0.3048006096012192


FLORIDA_EAST_FT = TransverseMercator()
