"""Dataset contracts: what a source is called, which raw columns feed which
typed columns, and which rules a row must meet to be kept.

A contract is plain data.  ``operators.conform`` compiles it into a single
``select`` and ``operators.quality`` compiles its rules into one filter
predicate, so Catalyst sees ordinary expressions it can push down and fuse.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Sequence, Union

# Contract type names and the Spark SQL types they stand for.
TYPE_NAMES = {
    "string": "string",
    "float": "float",
    "double": "double",
    "int": "int",
    "long": "bigint",
    "timestamp": "timestamp",
    "date": "date",
}

Source = Union[str, Sequence[str], None]


@dataclass(frozen=True)
class ColumnSpec:
    """One output column of a contract.

    ``source`` is a raw column name, a list of raw columns that together make a
    timestamp (two parts: date and ``HH:mm`` time; four parts: year, month,
    day, hour), or ``None`` for a declared column that no source feeds.
    ``rule`` is a SQL condition the value must meet; a null value passes the
    rule when the column is nullable and fails it otherwise.
    """

    name: str
    source: Source
    type: str
    nullable: bool = True
    rule: str | None = None

    @property
    def sourced(self) -> bool:
        return self.source is not None


@dataclass(frozen=True)
class TableContract:
    """A source contract: target table name, columns, keys and rules.

    ``not_null_keys`` lists columns whose null removes a row.  ``primary_key``
    is the deduplication key; among rows sharing it the survivor is the one
    with the smallest remaining columns, compared in contract order with nulls
    last.  ``row_rule`` is a cross-column SQL condition; a row goes only when
    it is false, an unknown result keeps the row.  ``check_labels`` renames
    checks (``not_null:<col>``, ``rule:<col>``, ``row_rule``) for quarantine
    listings.
    """

    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = ()
    not_null_keys: tuple[str, ...] = ()
    row_rule: str | None = None
    check_labels: dict = field(default_factory=dict)

    @property
    def sourced_columns(self) -> tuple[ColumnSpec, ...]:
        return tuple(c for c in self.columns if c.sourced)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.sourced_columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def value_columns(self) -> list[str]:
        """Sourced columns outside the primary key, in contract order."""
        return [c for c in self.column_names if c not in self.primary_key]

    @property
    def required_columns(self) -> list[str]:
        """Sourced columns that must not hold nulls (reported by validation)."""
        return [c.name for c in self.sourced_columns if not c.nullable]

    def extended(self, *extra: ColumnSpec, name: str | None = None) -> "TableContract":
        """This contract with extra columns appended, e.g. for an update batch."""
        return replace(self, name=name or self.name, columns=self.columns + tuple(extra))

    def inherit_from(self, base: "TableContract") -> "TableContract":
        """Fill keys, row rule and column rules absent here from ``base``,
        matching columns by name."""
        base_rules = {c.name: c for c in base.columns}
        cols = []
        for c in self.columns:
            b = base_rules.get(c.name)
            if b is not None and c.rule is None and b.rule is not None:
                c = replace(c, rule=b.rule, nullable=b.nullable)
            elif b is not None and c.nullable and not b.nullable:
                c = replace(c, nullable=False)
            cols.append(c)
        return replace(
            self,
            columns=tuple(cols),
            primary_key=self.primary_key or base.primary_key,
            not_null_keys=self.not_null_keys or base.not_null_keys,
            row_rule=self.row_rule or base.row_rule,
            check_labels=self.check_labels or base.check_labels,
        )


# Raw trip column names and their contract columns.
TAXI_TRIPS = TableContract(
    name="taxi_trips",
    columns=(
        ColumnSpec("trip_id", None, "int", nullable=False),
        ColumnSpec("pu_datetime", "tpep_pickup_datetime", "timestamp", nullable=False),
        ColumnSpec("do_datetime", "tpep_dropoff_datetime", "timestamp", nullable=False),
        ColumnSpec("pu_location_id", "PULocationID", "int"),
        ColumnSpec("do_location_id", "DOLocationID", "int"),
        ColumnSpec("fare_amount", "fare_amount", "float", rule="fare_amount >= 0"),
        ColumnSpec("trip_distance", "trip_distance", "float", rule="trip_distance >= 0"),
    ),
    primary_key=("pu_datetime", "do_datetime", "pu_location_id", "do_location_id"),
    not_null_keys=("pu_location_id", "do_location_id"),
    row_rule="pu_datetime <= do_datetime",
    check_labels={
        "not_null:pu_location_id": "null_pu_location",
        "not_null:do_location_id": "null_do_location",
        "rule:fare_amount": "negative_fare",
        "rule:trip_distance": "negative_distance",
        "row_rule": "dropoff_before_pickup",
    },
)

TAXI_ZONE_LOOKUP = TableContract(
    name="taxi_zone_lookup",
    columns=(
        ColumnSpec("location_id", "LocationID", "int", nullable=False),
        ColumnSpec("county", "Borough", "string", nullable=False),
        ColumnSpec("zone", "Zone", "string", nullable=False),
    ),
    primary_key=("location_id",),
    not_null_keys=("location_id", "county"),
)

WEATHER = TableContract(
    name="weather",
    columns=(
        ColumnSpec("datetime", ("year", "month", "day", "hour"), "timestamp", nullable=False),
        ColumnSpec("temp", "temp", "float"),
        ColumnSpec("rhum", "rhum", "int", rule="rhum BETWEEN 0 AND 100"),
        ColumnSpec("prcp", "prcp", "float", rule="prcp >= 0"),
        ColumnSpec("snwd", "snwd", "float", rule="snwd >= 0"),
        ColumnSpec("wdir", "wdir", "int", rule="wdir BETWEEN 0 AND 360"),
        ColumnSpec("wspd", "wspd", "float", rule="wspd >= 0"),
        ColumnSpec("cldc", "cldc", "int", rule="cldc BETWEEN 0 AND 100"),
        ColumnSpec("coco", "coco", "int"),
    ),
    primary_key=("datetime",),
    not_null_keys=("datetime",),
)

AIR_QUALITY = TableContract(
    name="air_quality",
    columns=(
        ColumnSpec("county", "county_name", "string", nullable=False),
        ColumnSpec("datetime", ("date_local", "time_local"), "timestamp", nullable=False),
        ColumnSpec("measurement", "sample_measurement", "float", rule="measurement >= 0"),
    ),
    primary_key=("county", "datetime"),
    not_null_keys=("county", "datetime"),
)

# Update batches have their own contracts with no keys or rules; the apply
# jobs inherit those from the base contracts by column name.
TAXI_TRIPS_UPDATE = TableContract(
    name="taxi_trips",
    columns=tuple(
        ColumnSpec(c.name, c.source, c.type, nullable=True) for c in TAXI_TRIPS.columns
    ),
)
WEATHER_UPDATE = TableContract(
    name="weather",
    columns=tuple(ColumnSpec(c.name, c.source, c.type) for c in WEATHER.columns)
    + (ColumnSpec("humidity", "humidity", "int"),),
)
AIR_QUALITY_UPDATE = TableContract(
    name="air_quality",
    columns=tuple(ColumnSpec(c.name, c.source, c.type) for c in AIR_QUALITY.columns)
    + (ColumnSpec("aqi", "aqi", "float"),),
)

BASE_CONTRACTS = {
    c.name: c for c in (TAXI_TRIPS, TAXI_ZONE_LOOKUP, WEATHER, AIR_QUALITY)
}
UPDATE_CONTRACTS = {
    c.name: c for c in (TAXI_TRIPS_UPDATE, WEATHER_UPDATE, AIR_QUALITY_UPDATE)
}


def contract_from_dict(conf: dict) -> TableContract:
    """Build a contract from its JSON form: ``name``, ``columns`` (each with
    ``source``, ``name``, ``type``, ``nullable`` and perhaps ``expr``),
    ``primary_keys``, ``foreign_keys`` (never null) and ``row_expr``, a condition
    or a list of conditions that rows must meet."""
    conditions = conf.get("row_expr") or []
    if isinstance(conditions, str):
        conditions = [conditions]
    cols = tuple(
        ColumnSpec(
            name=c["name"],
            source=c.get("source"),
            type=c.get("type", "string"),
            nullable=c.get("nullable", True),
            rule=c.get("expr"),
        )
        for c in conf["columns"]
    )
    return TableContract(
        name=conf["name"],
        columns=cols,
        primary_key=tuple(conf.get("primary_keys") or ()),
        not_null_keys=tuple(conf.get("foreign_keys") or ()),
        row_rule=" AND ".join(f"({c})" for c in conditions) or None,
    )
