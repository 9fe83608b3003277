"""Sport categories and the business terms users say for them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sport types mapped to each category; exact, case-sensitive matches. Every
# other sport type, and NULL, falls into OTHERS.
SPORT_CATEGORIES: dict[str, tuple[str, ...]] = {
    "Running": ("Run", "TrailRun"),
    "Cycling": ("Ride", "EBikeRide", "VirtualRide"),
    "Swimming": ("Swim",),
    "Walking": ("Hike", "Walk"),
    "Fitness": ("Workout", "HighIntensityIntervalTraining", "Rowing"),
}
OTHERS = "Others"
MAPPED_SPORT_TYPES: tuple[str, ...] = tuple(t for ts in SPORT_CATEGORIES.values() for t in ts)

# Words users employ for each category, in English and French, compared after
# trimming spaces and lower-casing (accents matter).
CATEGORY_TERMS: dict[str, tuple[str, ...]] = {
    "Running": ("running", "course à pied", "footing"),
    "Cycling": ("cycling", "vélo", "bécane", "sortie vélo"),
    "Swimming": ("swimming", "natation", "piscine"),
    "Walking": ("walking", "marche", "rando"),
    "Fitness": ("fitness", "muscu", "cardio"),
}

# Gear words that imply a category: shoes are for running, bikes for cycling.
GEAR_TERMS: dict[str, tuple[str, ...]] = {
    "Running": ("chaussures", "paires"),
    "Cycling": ("vélos",),
}

# Ride types that are not ridden outdoors.
VIRTUAL_RIDE_TYPES = ("VirtualRide",)


def categorize(sport_type: Column, mapping: dict[str, tuple[str, ...]] = SPORT_CATEGORIES,
               default: str = OTHERS) -> Column:
    """Map a sport type column to its category; unmapped values and NULL give ``default``."""
    expr = None
    for category, types in mapping.items():
        cond = sport_type.isin(*types)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def normalize_term(term: str) -> str:
    return term.strip(" ").lower()


def resolve_term(term: str, include_gear_terms: bool = False) -> str | None:
    """The category a user's term names, or None for an unknown term."""
    wanted = normalize_term(term)
    tables = [CATEGORY_TERMS] + ([GEAR_TERMS] if include_gear_terms else [])
    for table in tables:
        for category, words in table.items():
            if wanted in words:
                return category
    return None
