"""Column names, types and domain constants shared by every job.

Column names are the lowercased Portuguese names used in the satellite exports.
"""

from collections.abc import Mapping

# Constants defined by the export format and the study area: the sentinel for a faulty reading,
# the country and biome in scope, and the strings treated as null.
FAULT_SENTINEL = -999
COUNTRY = "Brasil"
BIOME = "Amazônia"
NULL_STRINGS = ("", "NA", "N/A", "NaN", "null")

# Risk classes from low to high, and the daily fire radiative power (FRP) thresholds in MW.
RISK_CLASSES = ("Baixo", "Médio", "Alto")
MEDIUM_RISK_FRP = 100
HIGH_RISK_FRP = 500

# Column name suffixes for the risk classes.
RISK_SUFFIXES = ("baixo", "medio", "alto")

# Schema of the twelve detection columns, in the usual export order.
DETECTION_TYPES = {
    "datahora": "string",
    "satelite": "string",
    "pais": "string",
    "estado": "string",
    "municipio": "string",
    "bioma": "string",
    "diasemchuva": "int",
    "precipitacao": "double",
    "riscofogo": "double",
    "frp": "double",
    "latitude": "double",
    "longitude": "double",
}
MEASURE_COLUMNS = ("diasemchuva", "precipitacao", "riscofogo", "frp")
COORDINATE_COLUMNS = ("latitude", "longitude")

# Natural key of a detection: rows that match on these columns are duplicates.
DETECTION_KEY = ("detected_at", "satelite", "latitude", "longitude")

DAY_KEY = ("data", "municipio")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
