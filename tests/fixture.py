"""The 27-reading example network: three cities, nine stations, PM10 only.

Readings are one hour long and start in December 2019 (day and UTC hour below).
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from airstats import schemas

CITIES = [
    ("BIALYSTOK", "Białystok", "Bialystok", 53.13333, 23.16433, "PODLASKIE"),
    ("KATOWICE", "Katowice", "Katowice", 50.270908, 19.039993, "SLASKIE"),
    ("WROCLAW", "Wrocław", "Wroclaw", 51.107883, 17.038538, "DOLNOSLASKIE"),
]

PROVINCES = [("PODLASKIE", "Podlaskie"), ("SLASKIE", "Śląskie"),
             ("DOLNOSLASKIE", "Dolnośląskie"), ("LODZKIE", "Łódzkie")]

# City, its name in addresses, and the stations it lists; positions and streets are made up.
LISTED = [("BIALYSTOK", "Bialystok", [9983, 7978, 2920]), ("WROCLAW", "Wrocław", [787, 7901, 2141]),
          ("KATOWICE", "Katowice", [2227, 43, 1011])]
CENTRES = {c[0]: c[3:5] for c in CITIES}
STATIONS = [(city, station, CENTRES[city][0] + 0.01 * i, CENTRES[city][1] + 0.01, name, f"{i + 1}B", f"Test Street {station}")
            for city, name, stations in LISTED for i, station in enumerate(stations)]

SLOTS = ["29T12", "29T22", "29T23", "30T14", "30T22", "30T23"]
VALUES = {
    9983: [None, None, 46, None, 44, 51],
    7978: [None, 51, 46, None, 44, None],
    2920: [40, 54, None, 47, None, None],
    787: [None, None, 55, None, 34, 50],
    7901: [None, 48, 47, None, 44, None],
    2141: [40, 53, None, 45, None, None],
    2227: [None, None, 50, None, 32, 51],
    43: [None, 46, 49, None, 60, None],
    1011: [44, 40, None, 45, None, None],
}

PARAMETERS = [
    ("PM1", "PM1", None, True, "ug/m3"), ("PM25", "PM2.5", 25.0, True, "ug/m3"),
    ("PM10", "PM10", 50.0, True, "ug/m3"), ("NO2", "NO2", 200.0, True, "ug/m3"),
    ("SO2", "SO2", 350.0, True, "ug/m3"), ("CO", "CO", 30000.0, True, "ug/m3"),
    ("PRESSURE", "Pressure", None, False, "hPa"), ("HUMIDITY", "Humidity", None, False, "%"),
    ("TEMPERATURE", "Temperature", None, False, "C"),
]


def slot_times(slot: str) -> tuple[str, str]:
    day, hour = int(slot[:2]), int(slot[3:])
    start = f"2019-12-{day:02d}T{hour:02d}:00:00.000Z"
    end_day, end_hour = (day, hour + 1) if hour < 23 else (day + 1, 0)
    return start, f"2019-12-{end_day:02d}T{end_hour:02d}:00:00.000Z"


def reading_rows(extra=()):
    rows = []
    for sid, vals in VALUES.items():
        for slot, v in zip(SLOTS, vals):
            if v is not None:
                f, t = slot_times(slot)
                rows.append((sid, f, t, "PM10", float(v), None))
    return rows + list(extra)


def write_tables(spark: SparkSession, folder: str, readings_extra=(), stations_extra=(),
                 cities_extra=(), payloads=()) -> str:
    """Write the example network (plus extra rows) as a tables folder."""
    stations = [(c, s, la, lo, ac, "Poland", st, n) for c, s, la, lo, ac, n, st in STATIONS]
    tables = {
        "provinces": (PROVINCES, schemas.PROVINCES),
        "parameters": (PARAMETERS, schemas.PARAMETERS),
        "cities": (CITIES + list(cities_extra), schemas.CITIES),
        "city_stations": (stations + list(stations_extra), schemas.CITY_STATIONS),
        "readings": (reading_rows(readings_extra), schemas.RAW_READINGS),
        "payloads": (list(payloads), schemas.PAYLOADS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
