"""Parse and validate raw responses from the surveillance service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.operators.selection import with_columns_no_pushdown
from feverline.sources import schemas

OK = "ok"

# Result code that the service returns on success.
_SUCCESS = 1

_VERDICT_COLUMNS = [
    "response_id",
    "fetched_at",
    "verdict",
    "result",
    "message",
    "records",
]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def validate_responses(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each body into ``result``, ``message`` and ``epidata`` and add a validation ``verdict``.

    The verdict is 'unreadable' unless the body is exactly one JSON object, 'failed' unless it reports success,
    'no_data' if the records array is missing, and otherwise 'ok'. With ``strict``, any verdict other than 'ok'
    fails the job with the response's message.
    """
    verdict = (
        F.when(F.col("envelope").isNull(), "unreadable")
        .when(~F.col("envelope.result").eqNullSafe(_SUCCESS), "failed")
        .when(F.col("envelope.epidata").isNull(), "no_data")
        .otherwise(OK)
    )
    if strict:
        error_message = F.format_string(
            "Response %d is %s: %s", "response_id", verdict, "envelope.message"
        )
        verdict = F.when(verdict == OK, OK).otherwise(F.raise_error(error_message))
    return _with_envelope(responses).select(
        "response_id", "fetched_at", verdict.alias("verdict"), "envelope.*"
    )


def get_validation_results(validated: DataFrame) -> DataFrame:
    """Return one row per response with its record count. Payloads are dropped before deduplication."""
    return (
        validated.withColumn("records", F.array_size("epidata"))
        .select(_VERDICT_COLUMNS)
        .distinct()
    )


def unnest_responses(validated: DataFrame) -> DataFrame:
    """Flatten valid responses to one row per record, with array index ``place``. Invalid responses get one row each."""
    is_valid = F.col("verdict") == OK
    records = F.posexplode_outer(F.when(is_valid, F.col("epidata"))).alias(
        "place", "record"
    )
    metadata = {
        "message": F.when(~is_valid, F.col("message")),
        "records": F.array_size("epidata"),
    }
    return (
        validated.withColumns(metadata)
        .select(*_VERDICT_COLUMNS, records)
        .select(*_VERDICT_COLUMNS, "place", "record.*")
    )


def get_failed_responses(unnested: DataFrame) -> DataFrame:
    """Return the validation results for responses whose requests must be retried."""
    return unnested.filter(F.col("verdict") != OK).select(_VERDICT_COLUMNS).distinct()


def _with_envelope(responses: DataFrame) -> DataFrame:
    """Add the parsed body as ``envelope``, which is null unless the body is exactly one complete JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the body is wrapped in an array
    and followed by a sentinel holding its hash; trailing content either corrupts the array or displaces the sentinel.
    """
    sentinel = F.xxhash64("body").cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), "body", F.lit(',{"message":"'), sentinel, F.lit('"}]}')
    )
    parsed = F.from_json(
        wrapped,
        f"items array<struct<{schemas.RESPONSE_BODY}>>, broken string",
        _STRICT_JSON_OPTIONS,
    )
    is_well_formed = F.col("parsed.broken").isNull() & (
        F.get("parsed.items", 1)["message"] == F.col("mark")
    )
    envelope = F.when(is_well_formed, F.get("parsed.items", 0))
    return with_columns_no_pushdown(
        responses, {"mark": sentinel, "parsed": parsed}
    ).withColumn("envelope", envelope)
