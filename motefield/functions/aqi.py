"""Air-quality index (AQI): bands 1 to 10 for dust concentrations, and their category labels."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motefield.functions.numbers import try_parse_float


class Band(NamedTuple):
    """An AQI band covering concentrations from ``lo`` to ``hi`` inclusive, in micrograms per cubic metre."""

    aqi: int
    lo: int
    hi: int


# UK Daily Air Quality Index: bands 1 to 9 for each pollutant, followed by the maximum AQI of each category.
PM25_BANDS = (
    Band(1, 0, 11),
    Band(2, 12, 23),
    Band(3, 24, 35),
    Band(4, 36, 41),
    Band(5, 42, 47),
    Band(6, 48, 53),
    Band(7, 54, 58),
    Band(8, 59, 64),
    Band(9, 65, 70),
)
PM10_BANDS = (
    Band(1, 0, 16),
    Band(2, 17, 33),
    Band(3, 34, 50),
    Band(4, 51, 58),
    Band(5, 59, 66),
    Band(6, 67, 75),
    Band(7, 76, 83),
    Band(8, 84, 91),
    Band(9, 92, 99),
)
RANGES = (("Low", 3), ("Medium", 6), ("High", 9), ("Very High", 10))
TOP_INDEX = 10

DUST_NAMES = ("P1", "P2")

# The published PM10 table ends band 9 at 100, one above the upper bound used during ingestion.
_PUBLISHED_PM10_EDGE = Band(9, 100, 100)


@dataclass(frozen=True)
class AqiScale:
    """Mapping from dust concentrations to AQI values.

    The defaults match the rule used for the stored historical data: band boundaries are integers, and a value
    outside every band (11.5, a negative value, NaN) gets the maximum AQI.

    ``continuous`` closes those gaps by extending each band up to the next one, and maps negative
    values and NaN to null. ``swapped`` treats ``P1`` as PM10 and ``P2`` as PM2.5, for sensor networks
    that use that channel naming.
    """

    pm25_bands: tuple[Band, ...] = PM25_BANDS
    pm10_bands: tuple[Band, ...] = PM10_BANDS
    continuous: bool = False
    swapped: bool = False

    @classmethod
    def from_table(cls, bands: DataFrame) -> AqiScale:
        """Collect the bands from a table so they can be inlined into the query plan, avoiding a join.

        The table must have at most one row per dust value type and AQI value.
        """
        valid_keys = {
            (name, aqi) for name in DUST_NAMES for aqi in range(1, TOP_INDEX + 1)
        }
        dust_bands = bands.filter(F.col("value_type").isin(*DUST_NAMES))
        rows = dust_bands.select("value_type", "aqi", "lo", "hi").take(
            len(valid_keys) + 1
        )
        if len(valid_keys.intersection(row[:2] for row in rows)) < len(rows):
            raise ValueError(
                f"a band table has one row per value type and index from 1 to {TOP_INDEX}"
            )
        pm25_bands, pm10_bands = (
            tuple(sorted(Band(*row[1:]) for row in rows if row.value_type == name))
            for name in DUST_NAMES
        )
        return cls(pm25_bands, pm10_bands)

    def with_rule(self, *, continuous: bool = False, swapped: bool = False) -> AqiScale:
        """Return a copy with the same bands and the given ``continuous`` and ``swapped`` flags."""
        return replace(self, continuous=continuous, swapped=swapped)

    def pm25(self, value: Column) -> Column:
        """Return the AQI for a PM2.5 concentration, or null for null input."""
        return self._band(value, self.pm25_bands)

    def pm10(self, value: Column) -> Column:
        """Return the AQI for a PM10 concentration, or null for null input."""
        aqi = self._band(value, self.pm10_bands)
        edge_band = _PUBLISHED_PM10_EDGE
        return (
            F.when(value == edge_band.hi, edge_band.aqi).otherwise(aqi)
            if self.continuous
            else aqi
        )

    def p1(self, value: Column) -> Column:
        """Return the AQI for a ``P1`` channel value."""
        return self.pm10(value) if self.swapped else self.pm25(value)

    def p2(self, value: Column) -> Column:
        """Return the AQI for a ``P2`` channel value."""
        return self.pm25(value) if self.swapped else self.pm10(value)

    def of_measure(self, name: Column, value: Column) -> Column:
        """Return the AQI for a measure name and its parsed value, or null for non-dust measures."""
        return F.when(name == "P1", self.p1(value)).when(name == "P2", self.p2(value))

    def of_dust(self, dust_measures: Column) -> Column:
        """Return the maximum AQI over an array produced by :func:`parse_dust_values`."""
        return F.array_max(
            F.transform(
                dust_measures,
                lambda measure: self.of_measure(measure["name"], measure["value"]),
            )
        )

    def of_reading(self, measures: Column) -> Column:
        """Return the maximum AQI over a reading's measures, or null if there is no parseable dust value."""
        return self.of_dust(parse_dust_values(measures))

    def of_record(self, p1: Column, p2: Column) -> Column:
        """Compute a record's AQI as ingestion does: at 32-bit precision, and null when ``p2`` is null."""
        return F.when(
            p2.isNotNull(),
            F.greatest(self.p1(p1.cast("float")), self.p2(p2.cast("float"))),
        )

    def _band(self, value: Column, bands: tuple[Band, ...]) -> Column:
        is_invalid = (
            value.isNull() | F.isnan(value) | (value < 0)
            if self.continuous
            else value.isNull()
        )
        aqi = F.when(is_invalid, F.lit(None).cast("int"))
        for band in bands:
            within_upper_bound = (
                value < band.hi + 1 if self.continuous else value <= band.hi
            )
            aqi = aqi.when(within_upper_bound & (value >= band.lo), band.aqi)
        return aqi.otherwise(TOP_INDEX)


STANDARD_SCALE = AqiScale()


def parse_dust_values(measures: Column) -> Column:
    """Extract a reading's dust measures as ``(name, value)`` structs, parsing each value once."""
    dust_measures = F.filter(
        measures, lambda measure: measure["value_type"].isin(*DUST_NAMES)
    )
    return F.transform(
        dust_measures,
        lambda measure: F.struct(
            measure["value_type"].alias("name"),
            try_parse_float(measure["value"]).alias("value"),
        ),
    )


def pm25_aqi(value: Column) -> Column:
    """Return the standard AQI for a PM2.5 concentration, compared as a 32-bit float."""
    return STANDARD_SCALE.pm25(value.cast("float"))


def pm10_aqi(value: Column) -> Column:
    """Return the standard AQI for a PM10 concentration, compared as a 32-bit float."""
    return STANDARD_SCALE.pm10(value.cast("float"))


def aqi_label(aqi: Column) -> Column:
    """Return the category label for an AQI value, or null if it is outside 1 to 10."""
    label = F.when(aqi < 1, F.lit(None).cast("string"))
    for name, max_aqi in RANGES:
        label = label.when(aqi <= max_aqi, name)
    return label


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``pm25_aqi``, ``pm10_aqi`` and ``aqi_label`` as temporary functions in this session.

    They are SQL functions, which Spark inlines into the calling query.
    """
    for function_name, bands in (("pm25_aqi", PM25_BANDS), ("pm10_aqi", PM10_BANDS)):
        when_clauses = " ".join(
            f"WHEN value BETWEEN {band.lo} AND {band.hi} THEN {band.aqi}"
            for band in bands
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {function_name}(value FLOAT) RETURNS INT "
            f"RETURN CASE {when_clauses} WHEN value IS NOT NULL THEN {TOP_INDEX} END"
        )
    when_clauses = " ".join(
        f"WHEN aqi <= {max_aqi} THEN '{name}'" for name, max_aqi in RANGES
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION aqi_label(aqi INT) RETURNS STRING "
        f"RETURN CASE WHEN aqi < 1 THEN NULL {when_clauses} END"
    )
