"""Test data builders. Row builders return valid defaults that keyword arguments can override."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

HEADER = (
    "DataHora,Satelite,Pais,Estado,Municipio,Bioma,DiaSemChuva,Precipitacao,RiscoFogo,FRP,"
    "Latitude,Longitude"
)

_TIMESTAMP_TYPE = pa.timestamp("us")
_PAYLOAD_TYPES = {
    "municipio": "string",
    "detected_at": _TIMESTAMP_TYPE,
    "frp": "double",
    "remark": "string",
}
_TABLE_SCHEMAS = {
    "hotspots": {
        "hotspot_id": "int64",
        "source_file": "string",
        "loaded_at": _TIMESTAMP_TYPE,
        **dict.fromkeys(
            ["datahora", "satelite", "pais", "estado", "municipio", "bioma"], "string"
        ),
        "diasemchuva": "int32",
        **dict.fromkeys(
            ["precipitacao", "riscofogo", "frp", "latitude", "longitude"], "double"
        ),
    },
    "export_lines": {"line_id": "int64", "file_path": "string", "line_text": "string"},
    "weather_readings": {
        "point_id": "int64",
        "municipio": "string",
        "reading_date": "date32",
        **dict.fromkeys(
            ["precipitacao", "riscofogo", "temperatura", "umidade"], "double"
        ),
        "received_at": _TIMESTAMP_TYPE,
    },
    "fire_records": {
        "id": "string",
        **_PAYLOAD_TYPES,
        "created_at": _TIMESTAMP_TYPE,
        "created_by": "string",
        "updated_at": _TIMESTAMP_TYPE,
        "updated_by": "string",
        "deleted_at": _TIMESTAMP_TYPE,
        "deleted_by": "string",
        "is_deleted": "bool",
    },
    "record_changes": {
        "change_id": "int64",
        "record_id": "string",
        "change_kind": "string",
        "changed_at": _TIMESTAMP_TYPE,
        "actor": "string",
        **_PAYLOAD_TYPES,
    },
}


def make_detection(hotspot_id: int, **changes: object) -> dict:
    """Build a valid ``hotspots`` row."""
    return {
        "hotspot_id": hotspot_id,
        "source_file": "a.csv",
        "loaded_at": datetime(2024, 10, 1),
        "datahora": "2024/08/01 12:00:00",
        "satelite": "S",
        "pais": "Brasil",
        "estado": "PA",
        "municipio": "A",
        "bioma": "Amazônia",
        "diasemchuva": 4,
        "precipitacao": 0.0,
        "riscofogo": 0.5,
        "frp": 60.0,
        "latitude": -5.0,
        "longitude": -55.0,
    } | changes


def make_export_line(**changes: object) -> str:
    """Build a valid CSV line with the column order of ``HEADER``."""
    detection = make_detection(0, **changes)
    return ",".join(str(detection[name]) for name in HEADER.lower().split(","))


def make_archive(lines_by_path: Mapping[str, Iterable[str]]) -> list[dict]:
    """Build ``export_lines`` rows from a mapping of file paths to lines."""
    entries = ((path, line) for path, lines in lines_by_path.items() for line in lines)
    return [
        {"line_id": line_id, "file_path": path, "line_text": line}
        for line_id, (path, line) in enumerate(entries)
    ]


def make_reading(day: date, **changes: object) -> dict:
    """Build a ``weather_readings`` row received at 22:00 on its reading date."""
    return {
        "point_id": 1,
        "municipio": "A",
        "reading_date": day,
        "precipitacao": 0.0,
        "riscofogo": 0.5,
        "temperatura": 30.0,
        "umidade": 60.0,
        "received_at": datetime(day.year, day.month, day.day, 22),
    } | changes


def record(record_id: str, **changes: object) -> dict:
    """Build an active ``fire_records`` row."""
    return {
        "id": record_id,
        "municipio": "A",
        "detected_at": None,
        "frp": 1.0,
        "remark": None,
        "created_at": datetime(2024, 12, 1),
        "created_by": "author",
        "updated_at": datetime(2024, 12, 2),
        "updated_by": "editor",
        "deleted_at": None,
        "deleted_by": None,
        "is_deleted": False,
    } | changes


def make_change(
    change_id: int, record_id: str, kind: str, day: int, **changes: object
) -> dict:
    """Build a ``record_changes`` row dated January 2025, with :func:`record`'s default payload."""
    return {
        "change_id": change_id,
        "record_id": record_id,
        "change_kind": kind,
        "changed_at": datetime(2025, 1, day),
        "actor": "clerk",
        **{name: record(record_id)[name] for name in _PAYLOAD_TYPES},
    } | changes


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table with the schema of the named input table."""
    return pa.Table.from_pylist(
        list(rows), pa.schema(_TABLE_SCHEMAS[table_name].items())
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    table = make_arrow_table(table_name, rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name in _TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_exports(folder: Path, lines_by_path: Mapping[str, Iterable[str]]) -> str:
    """Write text files under ``folder`` from a mapping of relative paths to lines."""
    for path, lines in lines_by_path.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)
