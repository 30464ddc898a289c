"""Event log constants and input table schemas."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Values sent by game clients. All are case-sensitive.
REGISTRATION = "registration"
PING = "session_ping"
START = "match_start"
FINISH = "match_finish"
OPERATING_SYSTEMS = ("iOS", "Android")
PING_STATES = ("started", "in_progress", "ended")
LOSS, DRAW, WIN = 0.0, 0.5, 1.0

IOS, ANDROID = OPERATING_SYSTEMS
REPORT_TYPES = (START, FINISH)
EVENT_TYPES = (REGISTRATION, PING, START, FINISH)
OUTCOMES = (LOSS, DRAW, WIN)

# Payload keys for each event type.
PAYLOAD_KEYS = {
    REGISTRATION: ("username", "country", "device_os"),
    PING: ("state", "device_os"),
    START: ("opponent_id", "map_id"),
    FINISH: ("opponent_id", "map_id", "outcome"),
}

LONG = LongType()
TEXT = StringType()
DOUBLE = DoubleType()
DATE = DateType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


ENVELOPE = build_schema(id=LONG, ts=LONG, event_type=TEXT, user_id=TEXT)
PAYLOAD = build_schema(
    username=TEXT,
    country=TEXT,
    device_os=TEXT,
    state=TEXT,
    opponent_id=TEXT,
    map_id=TEXT,
    outcome=DOUBLE,
)
RAW_EVENTS = build_schema(ENVELOPE, event_data=TEXT)
CLEAN_EVENTS = build_schema(ENVELOPE, PAYLOAD)
EVENT_BATCHES = build_schema(build_schema(batch_no=LONG), RAW_EVENTS)
LOADED_EVENTS = build_schema(build_schema(file_name=TEXT), RAW_EVENTS)
REFUSED_FILES = build_schema(file_name=TEXT, file_path=TEXT, malformed_cnt=LONG)
RAW_MAPS = build_schema(map_id=TEXT, map_name=TEXT)

USERS = build_schema(
    id=LONG,
    user_id=TEXT,
    username=TEXT,
    country=TEXT,
    device_os=TEXT,
    ts=LONG,
    registration_date=DATE,
)
SESSIONS = build_schema(
    user_id=TEXT, device_os=TEXT, session_start=LONG, session_end=LONG, duration=LONG
)
PAIRINGS = build_schema(
    player_a=TEXT,
    player_b=TEXT,
    map_id=TEXT,
    start_time=LONG,
    finish_time=LONG,
    outcome=DOUBLE,
)
MATCHES = build_schema(PAIRINGS, date=DATE, duration=LONG)

TABLES = {
    "raw_events": RAW_EVENTS,
    "raw_maps": RAW_MAPS,
    "refused_files": REFUSED_FILES,
    "clean_events": CLEAN_EVENTS,
    "event_batches": EVENT_BATCHES,
    "event_lines": build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "map_lines": build_schema(line_no=LONG, line_text=TEXT),
    "report_requests": build_schema(
        request_id=LONG,
        report_name=TEXT,
        countries=TEXT,
        oss=TEXT,
        map_name=TEXT,
        date_from=TEXT,
        date_to=TEXT,
    ),
}
