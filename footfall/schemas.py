"""Explicit schemas, which avoid schema inference on read and keep ``date`` as a string."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


LOG_TABLE_SCHEMA = columns(
    ip_address=STRING,
    http_verb=STRING,
    path=STRING,
    date=STRING,
    device=STRING,
    status=STRING,
)
ACCESS_LINES_SCHEMA = columns(
    line_id=BIGINT, server=STRING, received_at=TIMESTAMP, value=STRING
)
LOG_OBJECTS_SCHEMA = columns(object_key=STRING, modified_at=TIMESTAMP, body=BINARY)
ADDRESS_LABELS_SCHEMA = columns(
    label_id=BIGINT, ip_address=STRING, is_bot=BOOLEAN, labelled_at=TIMESTAMP
)
ADDRESS_BANS_SCHEMA = columns(
    ban_id=BIGINT, ip_address=STRING, starts_at=TIMESTAMP, ends_at=TIMESTAMP
)
ERASURE_REQUESTS_SCHEMA = columns(
    request_id=BIGINT, ip_address=STRING, first_day=DATE, last_day=DATE
)
IP_BLOCKS_SCHEMA = columns(cidr=STRING, network=STRING)
