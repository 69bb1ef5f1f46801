"""Parse endpoint pages, which are JSON arrays of positional candle rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.faults import (
    count_true,
    first_reason,
    has_inverted_prices,
    has_negative_measure,
)
from wickwork.functions.numbers import parse_number
from wickwork.functions.times import from_epoch_millis
from wickwork.schemas import (
    FACT_MEASURES,
    MEASURES,
    PAGE_FIELDS,
    SERIES_KEY,
    TEXT_LIMITS,
)

NUMERIC_FIELDS = len(PAGE_FIELDS) - 1
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_SENTINEL = "end of page"

# Fast path: nearly every row has eleven short numbers without exponents, so one regex match validates it.
PLAIN_NUMBER_PATTERN = r"-?[0-9]{1,30}+(?:\.[0-9]++)?+"
PLAIN_ROW_PATTERN = (
    rf"\A{PLAIN_NUMBER_PATTERN}(?:,{PLAIN_NUMBER_PATTERN}){{{NUMERIC_FIELDS - 1}}}\z"
)


def _parse_json_rows(payload: Column) -> Column:
    """Parse the payload with an appended sentinel, which the parser reaches only if there is no trailing content."""
    wrapped_payload = F.concat(F.lit("["), payload, F.lit(f',[["{END_SENTINEL}"]]]'))
    return F.from_json(
        wrapped_payload, "array<array<array<string>>>", STRICT_JSON_OPTIONS
    )


def _is_numeric(row: Column) -> Column:
    fields = F.slice(row, 1, NUMERIC_FIELDS)
    is_plain = F.array_join(fields, ",", "").rlike(PLAIN_ROW_PATTERN)
    return is_plain | F.forall(fields, lambda field: parse_number(field).isNotNull())


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse valid pages into ``rows`` and clear their payload. Invalid pages get a rejection ``reason``."""
    parsed = F.col("parsed")
    rows = F.get(parsed, 0)
    is_fully_parsed = (F.size(parsed) == 2) & (
        F.get(parsed, 1) == F.array(F.array(F.lit(END_SENTINEL)))
    )
    reason = first_reason(
        {
            "http": ~F.col("http_status").eqNullSafe(200),
            "not_an_array": ~is_fully_parsed.eqNullSafe(True) | rows.isNull(),
            "field_count": ~F.forall(
                rows, lambda row: F.size(row).eqNullSafe(len(PAGE_FIELDS))
            ),
            "not_a_number": ~F.forall(rows, _is_numeric),
        }
    )
    is_valid = F.isnull("reason")
    return (
        pages_df.withColumn("parsed", _parse_json_rows(F.col("payload")))
        .withColumn("reason", reason)
        .withColumns(
            {
                "rows": F.when(is_valid, rows),
                "payload": F.when(~is_valid, F.col("payload")),
            }
        )
        .drop("parsed")
    )


def parse_page_log(pages_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered pages by ``page_id``, then apply :func:`parse_pages`."""
    return parse_pages(pages_df.dropDuplicates(["page_id"]))


def get_invalid_pages(parsed_df: DataFrame) -> DataFrame:
    """Return invalid pages with their original payload and rejection reason."""
    return parsed_df.filter(F.isnotnull("reason")).drop("rows")


def summarize_page_outcomes(parsed_df: DataFrame) -> DataFrame:
    """Count pages, distinct requests and candles by fetch date, HTTP status and ``outcome``."""
    fetch_date = F.col("fetched_at").cast("date")
    outcome = F.coalesce("reason", F.lit("good"))
    return parsed_df.groupBy(
        fetch_date.alias("fetch_date"), "http_status", outcome.alias("outcome")
    ).agg(
        F.count("*").alias("page_count"),
        F.count_distinct("request_id").alias("request_count"),
        F.coalesce(F.sum(F.array_size("rows")), F.lit(0)).alias("candle_count"),
    )


def explode_page_rows(
    parsed_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode valid pages into rows with the ``passthrough_columns``, ``position`` and raw string ``fields``."""
    return parsed_df.select(
        *passthrough_columns, F.posexplode("rows").alias("position", "fields")
    )


def _get_raw_field(name: str) -> Column:
    """Return a raw string field from the output of :func:`explode_page_rows`."""
    return F.get("fields", list(PAGE_FIELDS).index(name))


def cast_page_fields() -> dict[str, Column]:
    """Cast :func:`explode_page_rows` fields to the candle schema, truncating fractional trades and milliseconds."""

    def cast_field(raw_value: Column, data_type: str) -> Column:
        if data_type == "string":
            return raw_value
        number = raw_value.try_cast("double")
        return (
            from_epoch_millis(number.try_cast("bigint"))
            if data_type == "timestamp_ntz"
            else number.try_cast(data_type)
        )

    return {
        name: cast_field(_get_raw_field(name), data_type)
        for name, data_type in PAGE_FIELDS.items()
    }


def cast_fields_for_validation() -> dict[str, Column]:
    """Like :func:`cast_page_fields`, but keep fractional trade counts, as truncation hides negatives such as -0.6."""
    return cast_page_fields() | {
        "num_trades": _get_raw_field("num_trades").try_cast("double")
    }


def decode_candles(parsed_df: DataFrame) -> DataFrame:
    """Return typed, unvalidated candles from all valid pages, with the page's symbol lowercased."""
    rows_df = explode_page_rows(
        parsed_df.withColumn("symbol", F.lower("symbol")),
        ["page_id", "symbol", "bar_interval"],
    )
    return rows_df.withColumns(cast_page_fields()).select(
        "page_id", "position", "symbol", "bar_interval", *PAGE_FIELDS
    )


def prepare_warehouse_rows(parsed_df: DataFrame) -> DataFrame:
    """Cast page rows to the warehouse types and add a rejection ``reason`` to rows that cannot be stored.

    Decimals are cast directly from the raw strings, which may have more precision than a double.
    """
    typed_df = explode_page_rows(parsed_df, ["page_id", *SERIES_KEY]).withColumns(
        cast_fields_for_validation()
    )
    rejection_rules = {
        "symbol_too_long": F.length(F.upper("symbol")) > TEXT_LIMITS["symbol"],
        "negative": has_negative_measure(),
        "invalid_ohlc": has_inverted_prices(),
    }
    flagged_df = typed_df.withColumns(
        {"reason": first_reason(rejection_rules), "num_trades": F.round("num_trades")}
    )
    measure_columns = {
        name: F.coalesce(
            _get_raw_field(name).try_cast(data_type), F.col(name).try_cast(data_type)
        )
        for name, data_type in FACT_MEASURES.items()
    }
    overflow_reason = F.when(
        count_true(map(F.isnull, ("open_time", *MEASURES))) > 0, "overflow"
    )
    return (
        flagged_df.withColumns(measure_columns)
        .withColumn("reason", F.coalesce("reason", overflow_reason))
        .withColumn("fields", F.when(F.isnotnull("reason"), F.col("fields")))
    )
