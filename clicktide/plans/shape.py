"""Shaping jobs: flatten, extract typed properties, normalize."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from clicktide.model import NORMALIZED_COLUMNS, NORMALIZED_SCHEMA
from clicktide.operators import shape
from clicktide.operators.pseudonyms import pseudonymize
from clicktide.plans.sqlparts import FLAT_SELECT_SQL, PARSED_EVENT_LOG_CTE, PROPS_SELECT_SQL
from clicktide.session import run_folder
from clicktide.sources.storage import read_layer, write_table
from clicktide.sources.tables import event_log, normalized_events


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events flattened to 20 typed columns, one row per raw row."""
    return shape.flatten_events(event_log(spark, data_dir))


FLATTEN_EVENTS_SQL = f"""WITH {PARSED_EVENT_LOG_CTE}
SELECT {FLAT_SELECT_SQL} FROM parsed"""


def extract_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events with the seven typed property columns added."""
    return shape.extract_properties(event_log(spark, data_dir))


EXTRACT_PROPERTIES_SQL = f"""SELECT event_log.*, {PROPS_SELECT_SQL} FROM event_log"""


def write_normalized(df: DataFrame, path: str) -> None:
    """Replace the normalized snapshot (partitioned by event date)."""
    write_table(shape.normalize_events(df), path, partition_by=("event_date",))


def normalize_clean_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Treat the raw rows as clean, write the 27-column normalized snapshot, read it back."""
    out_dir = out_dir or run_folder(spark, "normalized")
    path = f"{out_dir}/normalized"
    write_normalized(event_log(spark, data_dir), path)
    return read_layer(spark, path, NORMALIZED_SCHEMA)


NORMALIZE_CLEAN_EVENTS_SQL = f"""WITH {PARSED_EVENT_LOG_CTE}
SELECT {FLAT_SELECT_SQL}, {PROPS_SELECT_SQL} FROM parsed"""


SECRET_SETTING = "spark.clicktide.pseudonyms.secret"


def pseudonymize_events(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Events for analysts: keys in place of event, user and session ids, and no IP address.

    Copies made with the same secret can be joined.  Without an argument the
    secret comes from the session setting ``spark.clicktide.pseudonyms.secret``;
    if that is unset too, a random one holds until the session ends.
    """
    secret = secret or spark.conf.get(SECRET_SETTING, None)
    if not secret:
        secret = secrets.token_hex(32)
        spark.conf.set(SECRET_SETTING, secret)
    events = normalized_events(spark, data_dir).select(*[c for c in NORMALIZED_COLUMNS if c != "geo_ip"])
    return pseudonymize(events, secret, {"event_id": "event_key", "user_id": "user_key", "session_id": "session_key"})
