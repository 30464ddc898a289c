"""Build user records from registration events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics import schemas
from matchlytics.functions.dates import epoch_date
from matchlytics.operators.cleaning import has_event_type


def extract_users(events: DataFrame) -> DataFrame:
    """Return one row per valid registration, so a player who registered twice has two rows."""
    registrations = events.filter(has_event_type(schemas.REGISTRATION))
    with_date = registrations.withColumn("registration_date", epoch_date("ts"))
    extra_columns = [
        name for name in events.columns if name not in schemas.CLEAN_EVENTS.names
    ]
    return with_date.selectExpr(*schemas.USERS.names, *extra_columns)


def get_first_registrations(users: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the earliest registration for each ``user_id``."""
    value_columns = [name for name in columns if name not in ("ts", "id")]
    earliest = users.groupBy("user_id").agg(
        F.min(F.struct("ts", "id", *value_columns)).alias("first")
    )
    return earliest.select("user_id", *(f"first.{name}" for name in columns))
