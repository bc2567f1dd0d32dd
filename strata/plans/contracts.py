"""Table contracts of the motor-racing pipeline.

One ``StructType`` and one key list per table; reader schemas, bronze and silver
table layouts and merge keys are all derived from these, so a column change is
made in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LINEAGE_FIELDS = [
    T.StructField("input_file_name", T.StringType()),
    T.StructField("date_part", T.DateType()),
    T.StructField("load_timestamp", T.TimestampType()),
]
LINEAGE = [f.name for f in LINEAGE_FIELDS]


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _schema(ddl: str) -> T.StructType:
    """Schema from ``name type, ...`` text (flat columns of simple types)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


@dataclass(frozen=True)
class TableContract:
    """Columns, key and landing format of one source table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    landing: str
    extra_columns: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def bronze_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, *LINEAGE_FIELDS])


CIRCUITS = TableContract(
    "circuits",
    _schema(
        "circuitId bigint, circuitRef string, name string, location string, country string,"
        " lat double, lng double, alt string, url string"
    ),
    ("circuitId",),
    "csv",
)
DRIVERS = TableContract(
    "drivers",
    _schema(
        "driverId bigint, driverRef string, number string, code string, forename string,"
        " surname string, dob date, nationality string, url string"
    ),
    ("driverId",),
    "csv",
)
RACE = TableContract(
    "race",
    _schema(
        "raceId bigint, year int, round int, circuitId bigint, name string, date date,"
        " time string, url string"
    ),
    ("raceId",),
    "csv",
)
CONSTRUCTOR = TableContract(
    "constructor",
    _schema("constructorId bigint, constructorRef string, name string, nationality string, url string"),
    ("constructorId",),
    "workbook",
    ("sheet",),
)
RESULTS = TableContract(
    "results",
    _schema(
        "resultId bigint, raceId bigint, driverId bigint, constructorId bigint, number int,"
        " grid int, position int, positionText string, positionOrder int, points double,"
        " laps int, time string, milliseconds int, fastestLap int, rank int,"
        " fastestLapTime string, fastestLapSpeed double, statusId int"
    ),
    ("resultId",),
    "parquet",
)
QUALIFYING = TableContract(
    "qualifying",
    _schema(
        "qualifyId bigint, raceId bigint, driverId bigint, constructorId bigint, number int,"
        " position int, q1 string, q2 string, q3 string"
    ),
    ("qualifyId",),
    "jdbc",
)
LAPTIMES = TableContract(
    "laptimes",
    _schema("raceId bigint, driverId bigint, lap int, position int, time string, milliseconds int"),
    ("raceId", "driverId", "lap"),
    "text",
)
PITSTOP = TableContract(
    "pitstop",
    _schema(
        "raceId bigint, driverId bigint, stop int, lap int, time timestamp, duration string,"
        " milliseconds int"
    ),
    ("raceId", "driverId", "stop"),
    "stream",
)
TEAMS = TableContract(
    "teams",
    _schema(
        "id int, name string, logo string, base string, first_team_entry int,"
        " world_championships int, position int, number int, pole_positions int,"
        " fastest_laps int, president string, director string, technical_manager string,"
        " chassis string, engine string, tyres string"
    ),
    ("id",),
    "api",
)

# JSON element of a teams API reply: the team fields plus a nested finish object.
_FINISH = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("number", T.IntegerType())])
TEAM_ELEMENT = T.StructType(
    [
        T.StructField("highest_race_finish", _FINISH) if f.name == "position" else f
        for f in TEAMS.schema.fields
        if f.name != "number"
    ]
)

CONTRACTS: dict[str, TableContract] = {
    c.name: c
    for c in (CIRCUITS, DRIVERS, RACE, CONSTRUCTOR, RESULTS, QUALIFYING, LAPTIMES, PITSTOP, TEAMS)
}

# Fallback merge keys looked up by the lower-cased prefix of the first
# underscored column when no column name ends in Id, ID, Key or Code.
PREFIX_KEYS: dict[str, list[str]] = {
    "race": ["raceId"],
    "driver": ["driverId"],
    "constructor": ["constructorId"],
    "circuit": ["circuitId"],
    "result": ["resultId"],
    "qualifying": ["qualifyId"],
    "lap": ["raceId", "driverId", "lap"],
    "pitstop": ["raceId", "driverId", "stop"],
}

# The landed source tables that carry the name of their landing file.
FILE_TABLES = ["circuits", "drivers", "race", "constructor", "results", "laptimes", "pitstop"]

# Silver table order of a full promotion run.
SILVER_ORDER = [
    "circuits", "drivers", "race", "constructor", "results", "qualifying", "laptimes", "pitstop", "teams",
]
