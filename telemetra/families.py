"""Declarative description of the three sensor families.

One spec per family replaces per-family copies of the ingest, document and
export logic: the operators read columns, measures and policies from here.
"""

from __future__ import annotations

from dataclasses import dataclass

# Cells that count as missing when an export is read (pandas' default
# missing-value tokens, matched exactly and case-sensitively).
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Export column names that stand for a nested source header.  Any other
# column name without a dot is a field of ``object``; a column whose name
# already holds dots is its own header path.
HEADER_PATHS = {
    "time": "time",
    "f_cnt": "fCnt",
    "application_name": "deviceInfo.applicationName",
    "device_name": "deviceInfo.deviceName",
    "dev_eui": "deviceInfo.devEui",
    "tenant_name": "deviceInfo.tenantName",
    "address": "deviceInfo.tags.Address",
    "location": "deviceInfo.tags.Location",
    "laeq": "object.LAeq",
    "lai": "object.LAI",
    "lai_max": "object.LAImax",
}


def header_path(column: str) -> str:
    """Source header path (dotted) of an export column."""
    if "." in column:
        return column
    return HEADER_PATHS.get(column, f"object.{column}")


_EXPORT_NAMES = {path: name for name, path in HEADER_PATHS.items()}


def export_name(path: str) -> str:
    """Snake-case export column name of a source header path."""
    if path in _EXPORT_NAMES:
        return _EXPORT_NAMES[path]
    return path.split(".", 1)[1] if path.startswith("object.") else path


AIR_MEASURES = ("co2", "temperature", "humidity", "pressure")
AIR_TEXT = tuple(f"{m}_{kind}" for m in AIR_MEASURES for kind in ("status", "message"))
SOUND_MEASURES = ("LAeq", "LAI", "LAImax")


@dataclass(frozen=True)
class Family:
    name: str              # tipo of its documents: EM310, EM500, WS302
    table: str             # stored family table
    export: str            # export table name
    file_name: str         # exact CSV file name of the export
    identity: str          # deviceInfo key naming the sensor
    identity_column: str   # stored column of that key
    measures: tuple        # object keys holding measures
    text_fields: tuple     # other object keys stored as text
    require_all: bool      # every measure and status valid (EM310) or any measure (others)
    # How the export job writes missing object cells: "omit" drops them,
    # "null" writes JSON null when object has any cell, "forced" always
    # writes object with JSON nulls.
    object_nulls: str
    table_columns: tuple   # stored columns after id, time

    @property
    def export_whitelist(self) -> tuple:
        """Header paths the export job keeps, in order."""
        ident = "deviceInfo.deviceName" if self.identity == "deviceName" else "deviceInfo.tenantName"
        obj = [f"object.{k}" for k in self._object_order]
        return ("time", ident, "deviceInfo.tags.Address", "deviceInfo.tags.Location", *obj)

    @property
    def _object_order(self) -> tuple:
        if self.name == "EM500":
            out = []
            for m in AIR_MEASURES:
                out += [m, f"{m}_status", f"{m}_message"]
            return tuple(out)
        return self.measures + self.text_fields


EM310 = Family(
    name="EM310", table="em310_soterrados", export="em310_export",
    file_name="EM310-UDL-915M soterrados nov 2024.csv",
    identity="deviceName", identity_column="device_name",
    measures=("distance",), text_fields=("status",), require_all=True,
    object_nulls="omit",
    table_columns=("device_name", "Address", "Location", "distance", "status"),
)

EM500 = Family(
    name="EM500", table="em500_co2", export="em500_export",
    file_name="EM500-CO2-915M nov 2024.csv",
    identity="deviceName", identity_column="device_name",
    measures=AIR_MEASURES, text_fields=AIR_TEXT, require_all=False,
    object_nulls="forced",
    table_columns=("device_name", "Address", "Location")
    + tuple(c for m in AIR_MEASURES for c in (m, f"{m}_status", f"{m}_message")),
)

WS302 = Family(
    name="WS302", table="ws302_sonido", export="ws302_export",
    file_name="WS302-915M SONIDO NOV 2024.csv",
    identity="tenantName", identity_column="tenant_name",
    measures=SOUND_MEASURES, text_fields=("status",), require_all=False,
    object_nulls="null",
    table_columns=("tenant_name", "Address", "Location", "LAeq", "LAI", "LAImax", "status"),
)

FAMILIES = (EM310, EM500, WS302)
BY_NAME = {f.name: f for f in FAMILIES}
BY_TABLE = {f.table: f for f in FAMILIES}
BY_EXPORT = {f.export: f for f in FAMILIES}

OTHER_TABLE = "otros"
OTHER_COLUMNS = ("device_name", "tenant_name", "Address", "Location", "data_json")

# Numeric measures of each stored table, for analytics that take a measure name.
TABLE_MEASURES = {
    "em310_soterrados": ("distance",),
    "em500_co2": AIR_MEASURES,
    "ws302_sonido": SOUND_MEASURES,
}
