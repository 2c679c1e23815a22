"""Parse raw extract rows, which store persons as JSON, into documents and rejected records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    first,
    inline,
    lit,
    size,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from reeldex.functions.defaults import array_or_empty
from reeldex.functions.evaluation import prevent_filter_pushdown
from reeldex.functions.persons import credited_person, skip_reason
from reeldex.functions.strict_json import (
    as_array,
    as_object,
    as_string,
    encode_json,
    is_plain_decimal,
    member,
    with_parsed_json,
)
from reeldex.operators.documents import to_documents


def parse_extract(extract: DataFrame) -> DataFrame:
    """Deduplicate an extract by ``row_id`` and parse each row without failing on malformed data.

    ``persons`` becomes an array of structs whose fields are null where the JSON has no string.
    ``copies`` counts the row's occurrences, ``bad`` flags a row whose rating or persons cannot be
    parsed, and ``rejects`` holds the position, reason and payload of each skipped row or person.
    """
    data_columns = [column for column in extract.columns if column != "row_id"]
    deduplicated = extract.groupBy("row_id").agg(
        count("*").alias("copies"),
        *(first(column).alias(column) for column in data_columns)
    )
    rating = col("rating")
    elements = col("elements")
    has_valid_rating = rating.isNull() | (rating == "") | is_plain_decimal(rating)
    has_valid_persons = col("persons").isNull() | elements.isNotNull()
    is_invalid = ~(has_valid_rating & has_valid_persons)

    row_reject = _build_reject_struct(
        lit(0), lit("bad_row"), encode_json(struct(*data_columns))
    )
    person_rejects = array_compact(transform(elements, _build_person_reject))
    parsed = with_parsed_json(deduplicated, elements="persons").withColumn(
        "elements", prevent_filter_pushdown(as_array(elements))
    )
    return parsed.withColumns(
        {
            "bad": is_invalid,
            "rejects": when(is_invalid, array(row_reject)).otherwise(
                array_or_empty(person_rejects)
            ),
            "persons": array_or_empty(transform(elements, _parse_person)),
            "genres": array_or_empty(array_compact("genres")),
        }
    ).drop("elements")


def build_extract_documents(parsed: DataFrame) -> DataFrame:
    """Build a document from each valid row, with ``row_id`` as the last column."""
    return to_documents(parsed.filter(~col("bad")), "row_id")


def get_extract_rejects(parsed: DataFrame) -> DataFrame:
    """Return one record per rejected row (position 0) or rejected person (1-based position)."""
    rejects = parsed.select("row_id", "id", inline("rejects"))
    return rejects.select("row_id", "position", "id", "reason", "payload")


def build_extract_metrics() -> dict[str, Column]:
    """Return aggregate expressions over parsed rows that reconcile with the extract's row count."""
    is_valid = ~col("bad")
    fetched_count = zeroifnull(F.sum("copies"))
    return {
        "fetched": fetched_count,
        "repeated": fetched_count - count("*"),
        "bad_rows": count_if("bad"),
        "transformed": count_if(is_valid),
        "skipped_persons": zeroifnull(F.sum(when(is_valid, size("rejects")))),
        "high_water_micros": F.max(when(is_valid, unix_micros("modified"))),
    }


def _parse_person(element: Column) -> Column:
    return credited_person(
        *(as_string(member(element, key)) for key in ("id", "name", "role"))
    )


def _build_person_reject(element: Column, index: Column) -> Column:
    reason = when(as_object(element).isNull(), "malformed").otherwise(
        skip_reason(_parse_person(element))
    )
    return when(
        reason.isNotNull(), _build_reject_struct(index + 1, reason, to_json(element))
    )


def _build_reject_struct(position: Column, reason: Column, payload: Column) -> Column:
    return struct(
        position.alias("position"), reason.alias("reason"), payload.alias("payload")
    )
