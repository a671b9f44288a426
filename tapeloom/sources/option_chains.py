"""Parse raw option-chain responses and flatten them to one row per call or put leg."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.barriers import evaluated_once
from tapeloom.functions.numbers import finite
from tapeloom.functions.times import parse_date
from tapeloom.operators.legs import CALL, PUT, STOCK_OPTION
from tapeloom.sources.payloads import (
    JSON_TEXT_TYPE,
    document,
    failure_reason,
    is_text,
    parse_payload,
)

# The exchange's JSON schema and expiry date format. A strike can be any JSON value, so it is read as a string.
LEG_FIELDS = {
    "strikePrice": "string",
    "expiryDate": JSON_TEXT_TYPE,
    "openInterest": "bigint",
    "totalTradedVolume": "bigint",
}
LEG_SCHEMA = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in LEG_FIELDS.items())}>"
)
ITEM_SCHEMA = (
    f"struct<expiryDate: {JSON_TEXT_TYPE}, CE: {LEG_SCHEMA}, PE: {LEG_SCHEMA}>"
)
CHAIN_SCHEMA = f"struct<records: struct<expiryDates: array<{JSON_TEXT_TYPE}>, data: array<{ITEM_SCHEMA}>>>"
JSON_NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
EXPIRY_FORMAT = "dd-MMM-yyyy"

# Placeholder front expiry for a chain with no expiry dates.
NO_EXPIRY = "N/A"

STAGED_LEGS_SCHEMA = """
    response_id bigint, leg_no int, symbol string, trade_date date, instrument string, option_type string,
    strike double, expiry_date date, open_interest bigint, volume bigint"""

# These options let any symbol round-trip through CSV, including padded, empty, quoted and multiline values.
STAGING_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parse_chains(responses: DataFrame) -> DataFrame:
    """Return one row per distinct response, with its `front_expiry` and an array of `legs`, call before put.

    A response without usable legs gets a failure `reason` and retains its payload for quarantine. Deduplication runs
    after parsing so that no other payloads are shuffled.
    """
    payload = F.col("payload")
    expiries = F.col("body.records.expiryDates")
    items = F.col("body.records.data")
    expiry_arrays = [
        expiries,
        items["expiryDate"],
        items[CALL]["expiryDate"],
        items[PUT]["expiryDate"],
    ]
    type_checks = [
        F.coalesce(F.forall(array, is_text), F.lit(True)) for array in expiry_arrays
    ]
    front_expiry = F.coalesce(F.get(expiries, 0).cast("string"), F.lit(NO_EXPIRY))
    chain_struct = F.struct(
        F.least(F.col("body").isNotNull(), *type_checks).alias("readable"),
        F.flatten(F.transform(items, _extract_item_legs)).alias("legs"),
    )
    is_valid = F.col("reason").isNull()
    return (
        responses.withColumn("parsed", parse_payload(payload, CHAIN_SCHEMA))
        .withColumn("body", document(F.col("parsed"), payload, CHAIN_SCHEMA))
        .withColumn("front_expiry", front_expiry)
        .withColumn("chain", evaluated_once(chain_struct))
        .withColumn(
            "reason", failure_reason(F.col("chain.readable"), F.col("chain.legs"))
        )
        .select(
            "response_id",
            "run_date",
            "symbol",
            "reason",
            "front_expiry",
            F.when(is_valid, F.col("chain.legs")).alias("legs"),
            F.when(~is_valid, payload).alias("payload"),
        )
        .dropDuplicates(["response_id"])
    )


def explode_legs(chains: DataFrame) -> DataFrame:
    """Explode the parsed `chains` to one row per leg, using the run date as the trade date.

    `in_front_expiry` indicates whether the leg is listed under its chain's `front_expiry`.
    """
    legs = chains.select("*", F.posexplode("legs").alias("leg_no", "leg"))
    return legs.select(
        "response_id",
        "leg_no",
        "symbol",
        F.col("run_date").alias("trade_date"),
        F.lit(STOCK_OPTION).alias("instrument"),
        "leg.option_type",
        finite(
            F.when(
                F.col("leg.strike").rlike(JSON_NUMBER_PATTERN),
                F.col("leg.strike").try_cast("double"),
            )
        ).alias("strike"),
        parse_date(F.col("leg.expiry"), EXPIRY_FORMAT).alias("expiry_date"),
        F.coalesce("leg.open_interest", F.lit(0)).alias("open_interest"),
        F.coalesce("leg.volume", F.lit(0)).alias("volume"),
        "front_expiry",
        "leg.in_front_expiry",
    )


def get_failed_chains(chains: DataFrame) -> DataFrame:
    """Return the parsed `chains` that have no legs as quarantine rows."""
    return chains.filter(F.col("reason").isNotNull()).select(
        F.lit("option_chains").alias("source_table"),
        "response_id",
        "run_date",
        F.col("symbol").alias("requested"),
        "reason",
        "payload",
    )


def stage_legs(legs: DataFrame, path: str) -> DataFrame:
    """Write `legs` to the new directory `path` as CSV with a header, then read them back."""
    legs.drop("front_expiry", "in_front_expiry").write.options(
        **STAGING_CSV_OPTIONS
    ).csv(path)
    return (
        legs.sparkSession.read.schema(STAGED_LEGS_SCHEMA)
        .options(**STAGING_CSV_OPTIONS)
        .csv(path, mode="FAILFAST")
    )


def _extract_item_legs(item: Column) -> Column:
    def build_leg(option_type: str) -> Column:
        quote = item[option_type]
        return F.struct(
            F.lit(option_type).alias("option_type"),
            item["expiryDate"]
            .cast("string")
            .eqNullSafe(F.col("front_expiry"))
            .alias("in_front_expiry"),
            quote["strikePrice"].alias("strike"),
            quote["expiryDate"].cast("string").alias("expiry"),
            quote["openInterest"].alias("open_interest"),
            quote["totalTradedVolume"].alias("volume"),
        )

    def is_quoted(leg: Column) -> Column:
        return reduce(
            or_,
            [
                leg[name].isNotNull()
                for name in ("strike", "expiry", "open_interest", "volume")
            ],
        )

    return F.filter(F.array(build_leg(CALL), build_leg(PUT)), is_quoted)
