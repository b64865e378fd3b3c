"""Validate carriers' JSON poll responses and normalise them to a common shipment schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    isnull,
    lit,
    posexplode,
    schema_of_variant,
    struct,
    transform,
    when,
)

from yardlight.config.carriers import POLL_FIELDS, CarrierConfig, PollConfig
from yardlight.functions.branching import first_match, evaluate_once, map_lookup
from yardlight.functions.casts import utc_from_epoch, utc_from_offset, utc_from_zulu
from yardlight.sources.landing import with_json_array

JSON_OBJECT_TYPE = "map<string,variant>"
SHIPMENT_TYPE = "struct<shipment_id string, origin string, destination string, status string, eta timestamp_ntz>"
MIN_HTTP_ERROR_STATUS = 400

# Maps each ETA format to its required JSON type and its parser.
ETA_PARSERS = {
    "zulu": ("STRING", utc_from_zulu),
    "offset": ("STRING", utc_from_offset),
    "epoch": ("BIGINT", utc_from_epoch),
}

# Converts a carrier's record from JSON_OBJECT_TYPE to SHIPMENT_TYPE.
Normalizer = Callable[[Column], Column]


def _get_json_field(record: Column, path: str) -> Column:
    *parents, name = path.split(".")
    for parent in parents:
        record = record[parent].try_cast(JSON_OBJECT_TYPE)
    return record[name]


def build_poll_normalizer(poll_config: PollConfig) -> Normalizer:
    """Build a normaliser from a carrier's poll configuration."""

    def normalize(record: Column) -> Column:
        json_fields = {
            name: _get_json_field(record, poll_config.fields[name])
            for name in POLL_FIELDS
        }
        values = {name: field.cast("string") for name, field in json_fields.items()}
        json_type, parse_eta = ETA_PARSERS[poll_config.eta_form]
        values["eta"] = when(
            schema_of_variant(json_fields["eta"]) == json_type, parse_eta(values["eta"])
        )
        return struct(*(value.alias(name) for name, value in values.items()))

    return normalize


def build_poll_normalizers(carriers: CarrierConfig) -> dict[str, Normalizer]:
    """Build a normaliser for each poll configuration, keyed by carrier code."""
    return {
        code: build_poll_normalizer(poll_config)
        for code, poll_config in carriers.polls.items()
    }


def parse_polls(
    files_df: DataFrame, normalizers: Mapping[str, Normalizer]
) -> DataFrame:
    """Return one row per poll with its ``shipments``, or an ``error_kind`` if the whole response is rejected.

    Errors are recorded in the poll's row rather than raised, so one carrier's failure cannot affect another's polls.
    """
    is_success = coalesce(col("http_status") < MIN_HTTP_ERROR_STATUS, lit(False))
    response_body = when(is_success, col("body"))
    parsed_df = with_json_array(files_df, "objects", response_body, JSON_OBJECT_TYPE)
    # Reparse only responses that are not arrays of objects, to check whether they are arrays at all.
    parsed_df = with_json_array(
        parsed_df, "elements", when(isnull("objects"), response_body), "string"
    )

    shipments_by_carrier = {
        code: transform("objects", normalize) for code, normalize in normalizers.items()
    }
    shipments = map_lookup(
        "sender", shipments_by_carrier, lit(None).cast(f"array<{SHIPMENT_TYPE}>")
    )
    all_have_ids = forall(
        "shipments", lambda shipment: shipment["shipment_id"].isNotNull()
    )
    error_conditions = [
        (~is_success, "http_error"),
        (isnull("objects") & isnull("elements"), "not_a_list"),
        (~col("sender").isin(*normalizers), "unknown_carrier"),
        (~all_have_ids.eqNullSafe(True), "bad_record"),
    ]
    return (
        parsed_df.withColumn("shipments", evaluate_once(shipments))
        .withColumn("error_kind", first_match(error_conditions))
        .select(
            "file_id",
            col("sender").alias("carrier"),
            col("landed_at").alias("polled_at"),
            "error_kind",
            when(isnull("error_kind"), col("shipments")).alias("shipments"),
        )
    )


def explode_shipments(df: DataFrame) -> DataFrame:
    """Explode accepted polls into one row per shipment, with its one-based ``position`` in the response."""
    return df.select(
        "file_id",
        "polled_at",
        "carrier",
        posexplode("shipments").alias("index", "record"),
    ).select(
        "file_id",
        (col("index") + 1).alias("position"),
        "polled_at",
        "record.shipment_id",
        "carrier",
        "record.origin",
        "record.destination",
        "record.status",
        "record.eta",
    )
