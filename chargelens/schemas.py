"""Schemas for registry documents, the core table and the station table."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
COORDINATE = DecimalType(12, 8)
PRICE = DecimalType(6, 2)


def build_schema(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def prune_schema(schema: StructType, paths: Collection[str]) -> StructType:
    """Prune a schema to the fields selected by the given dotted paths."""
    selected_fields = {}
    for field in schema:
        prefix = f"{field.name}."
        if field.name in paths:
            selected_fields[field.name] = field.dataType
        elif subpaths := [
            path.removeprefix(prefix) for path in paths if path.startswith(prefix)
        ]:
            selected_fields[field.name] = prune_schema(field.dataType, subpaths)
    return build_schema(**selected_fields)


CONNECTOR_DOCUMENT_SCHEMA = build_schema(
    ID=LONG,
    ConnectionTypeID=INT,
    ConnectionType=build_schema(
        Title=TEXT, FormalName=TEXT, IsDiscontinued=BOOLEAN, IsObsolete=BOOLEAN
    ),
    Reference=TEXT,
    StatusTypeID=INT,
    StatusType=build_schema(
        Title=TEXT, IsOperational=BOOLEAN, IsUserSelectable=BOOLEAN
    ),
    LevelID=INT,
    Level=build_schema(Title=TEXT, Comments=TEXT, IsFastChargeCapable=BOOLEAN),
    Amps=INT,
    Voltage=INT,
    PowerKW=DOUBLE,
    CurrentTypeID=INT,
    CurrentType=build_schema(Title=TEXT, Description=TEXT),
    Quantity=INT,
    Comments=TEXT,
)

STATION_DOCUMENT_SCHEMA = build_schema(
    ID=LONG,
    AddressInfo=build_schema(
        Latitude=DOUBLE,
        Longitude=DOUBLE,
        Town=TEXT,
        StateOrProvince=TEXT,
        Postcode=TEXT,
        Country=build_schema(Title=TEXT),
        AccessComments=TEXT,
    ),
    Connections=ArrayType(CONNECTOR_DOCUMENT_SCHEMA),
    NumberOfPoints=INT,
    StatusType=build_schema(IsOperational=BOOLEAN),
    DateLastVerified=TEXT,
    DateCreated=TEXT,
    UsageCost=TEXT,
    UsageType=build_schema(IsPayAtLocation=BOOLEAN, IsMembershipRequired=BOOLEAN),
    OperatorInfo=build_schema(Title=TEXT),
)

RESPONSES_SCHEMA = build_schema(response_id=LONG, fetched_at=TIMESTAMP, body=TEXT)

FEED_SCHEMA = build_schema(
    delivery_id=LONG,
    fetched_at=TIMESTAMP,
    station_id=LONG,
    address_info=build_schema(
        town=TEXT,
        state_or_province=TEXT,
        postcode=TEXT,
        country=build_schema(title=TEXT),
        latitude=DOUBLE,
        longitude=DOUBLE,
        access_comments=TEXT,
    ),
    operator_info=build_schema(title=TEXT),
    status_type=build_schema(is_operational=BOOLEAN),
    usage_type=build_schema(is_pay_at_location=BOOLEAN, is_membership_required=BOOLEAN),
    usage_cost=TEXT,
    number_of_points=INT,
    date_created=TEXT,
    date_last_verified=TEXT,
    connections=ArrayType(
        build_schema(
            id=LONG,
            connection_type=build_schema(title=TEXT),
            status_type=build_schema(is_operational=BOOLEAN),
            power_kw=DOUBLE,
            quantity=INT,
        )
    ),
)


class CoreField(NamedTuple):
    """A core table column and its source field in each input format."""

    name: str
    data_type: DataType
    raw_column: str
    document_path: str
    feed_path: str


CORE_FIELDS = (
    CoreField("station_id", LONG, "id", "ID", "station_id"),
    CoreField(
        "latitude", DOUBLE, "latitude", "AddressInfo.Latitude", "address_info.latitude"
    ),
    CoreField(
        "longitude",
        DOUBLE,
        "longitude",
        "AddressInfo.Longitude",
        "address_info.longitude",
    ),
    CoreField("city", TEXT, "town", "AddressInfo.Town", "address_info.town"),
    CoreField(
        "state",
        TEXT,
        "state_or_province",
        "AddressInfo.StateOrProvince",
        "address_info.state_or_province",
    ),
    CoreField(
        "postal_code", TEXT, "postcode", "AddressInfo.Postcode", "address_info.postcode"
    ),
    CoreField(
        "country",
        TEXT,
        "country_title",
        "AddressInfo.Country.Title",
        "address_info.country.title",
    ),
    CoreField(
        "access_comments",
        TEXT,
        "access_comments",
        "AddressInfo.AccessComments",
        "address_info.access_comments",
    ),
    CoreField("connections", TEXT, "connections", "Connections", "connections"),
    CoreField(
        "num_charging_points",
        DOUBLE,
        "number_of_points",
        "NumberOfPoints",
        "number_of_points",
    ),
    CoreField(
        "is_operational",
        BOOLEAN,
        "is_operational",
        "StatusType.IsOperational",
        "status_type.is_operational",
    ),
    CoreField(
        "last_verified_date",
        TEXT,
        "date_last_verified",
        "DateLastVerified",
        "date_last_verified",
    ),
    CoreField("creation_date", TEXT, "date_created", "DateCreated", "date_created"),
    CoreField("usage_cost", TEXT, "usage_cost", "UsageCost", "usage_cost"),
    CoreField(
        "is_pay_at_location",
        BOOLEAN,
        "is_pay_at_location",
        "UsageType.IsPayAtLocation",
        "usage_type.is_pay_at_location",
    ),
    CoreField(
        "is_membership_required",
        BOOLEAN,
        "is_membership_required",
        "UsageType.IsMembershipRequired",
        "usage_type.is_membership_required",
    ),
    CoreField(
        "operator", TEXT, "operator_title", "OperatorInfo.Title", "operator_info.title"
    ),
)

# Connector table column -> field path in the connector document.
CONNECTOR_PATHS = {
    "connection_id": "ID",
    "connection_type_id": "ConnectionTypeID",
    "connection_type_title": "ConnectionType.Title",
    "connection_formal_name": "ConnectionType.FormalName",
    "is_discontinued": "ConnectionType.IsDiscontinued",
    "is_obsolete": "ConnectionType.IsObsolete",
    "reference": "Reference",
    "status_type_id": "StatusTypeID",
    "status_title": "StatusType.Title",
    "is_operational": "StatusType.IsOperational",
    "is_user_selectable": "StatusType.IsUserSelectable",
    "level_id": "LevelID",
    "level_title": "Level.Title",
    "level_comments": "Level.Comments",
    "is_fast_charge_capable": "Level.IsFastChargeCapable",
    "amps": "Amps",
    "voltage": "Voltage",
    "power_kw": "PowerKW",
    "current_type_id": "CurrentTypeID",
    "current_type_title": "CurrentType.Title",
    "current_type_description": "CurrentType.Description",
    "quantity": "Quantity",
    "comments": "Comments",
}

# Columns an export can provide. The loader adds ``point_lon``, ``point_lat`` and ``created_at``.
STATIONS_SCHEMA = build_schema(
    station_id=LONG,
    latitude=COORDINATE,
    longitude=COORDINATE,
    city=TEXT,
    county=TEXT,
    postal_code=TEXT,
    country=TEXT,
    operator=TEXT,
    is_operational=BOOLEAN,
    num_charging_points=INT,
    is_free=BOOLEAN,
    is_paid_unspecified=BOOLEAN,
    is_inaccessible=BOOLEAN,
    is_pay_at_location=BOOLEAN,
    is_membership_required=BOOLEAN,
    ac_price_huf_kwh=PRICE,
    dc_price_huf_kwh=PRICE,
    time_based_price_huf_min=PRICE,
    additional_fees=TEXT,
    usage_cost=TEXT,
    tesla_type=TEXT,
    last_verified_date=DATE,
    creation_date=DATE,
    access_comments=TEXT,
    notes=TEXT,
    original_text=TEXT,
)
LOADED_STATIONS_SCHEMA = StructType(
    [
        *STATIONS_SCHEMA,
        *build_schema(point_lon=DOUBLE, point_lat=DOUBLE, created_at=TIMESTAMP),
    ]
)

# Station table constraints: non-nullable columns and maximum string lengths in code points.
REQUIRED_COLUMNS = ("station_id", "latitude", "longitude")
MAX_TEXT_LENGTHS = {
    "city": 100,
    "county": 100,
    "postal_code": 20,
    "country": 50,
    "operator": 100,
}

# Defaults for columns missing entirely from an export; other missing columns default to null.
COLUMN_DEFAULTS = {
    "is_operational": True,
    "is_free": False,
    "is_paid_unspecified": False,
    "is_inaccessible": False,
    "is_pay_at_location": False,
    "is_membership_required": False,
}

# The only columns that an upsert overwrites for an existing station.
UPDATE_COLUMNS = (
    "latitude",
    "longitude",
    "city",
    "county",
    "postal_code",
    "country",
    "operator",
    "is_operational",
    "num_charging_points",
    "last_verified_date",
)

PRICE_COLUMNS = {
    "ac": "ac_price_huf_kwh",
    "dc": "dc_price_huf_kwh",
    "minute": "time_based_price_huf_min",
}
