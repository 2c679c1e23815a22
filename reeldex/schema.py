"""The film document schema and its search field mappings."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COLLECTION_NAME = "movies"
DEFAULT_TITLE = "Untitled"

# Maps each role to the document field that lists the people in that role.
ROLE_FIELDS = {"director": "directors", "actor": "actors", "writer": "writers"}
ROLES = list(ROLE_FIELDS)
PERSON_FIELDS = list(ROLE_FIELDS.values())
NAME_FIELDS = [f"{field}_names" for field in PERSON_FIELDS]

PERSON_SCHEMA = StructType(
    [StructField("id", StringType()), StructField("name", StringType())]
)

DOCUMENT_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("imdb_rating", DoubleType()),
        StructField("genres", ArrayType(StringType())),
        StructField("title", StringType()),
        StructField("description", StringType()),
        *(StructField(field, ArrayType(PERSON_SCHEMA)) for field in PERSON_FIELDS),
        *(StructField(field, ArrayType(StringType())) for field in NAME_FIELDS),
    ]
)
DOCUMENT_FIELDS = DOCUMENT_SCHEMA.fieldNames()

# A stored document also records the version of its source film row. Versions are compared by
# these columns in order; rows from the film table itself have no change_id and sort lowest.
VERSION_FIELDS = ["modified", "change_id"]
VERSIONED_DOCUMENT_SCHEMA = StructType(
    [
        *DOCUMENT_SCHEMA,
        StructField("modified", TimestampType()),
        StructField("change_id", LongType()),
    ]
)

# Text fields match on analyzed terms and keyword fields on the exact value. Nested fields are
# matched separately for each person.
ROOT_TEXT_FIELDS = ["title", "description", *NAME_FIELDS]
ROOT_KEYWORD_FIELDS = ["id", "genres", "title.raw"]
NESTED_TEXT_FIELDS = [f"{field}.name" for field in PERSON_FIELDS]
NESTED_KEYWORD_FIELDS = [f"{field}.id" for field in PERSON_FIELDS]

PROSE_FIELDS = ["title", "description"]
ROOT_FIELDS = ROOT_TEXT_FIELDS + ROOT_KEYWORD_FIELDS
NESTED_FIELDS = NESTED_TEXT_FIELDS + NESTED_KEYWORD_FIELDS
TEXT_FIELDS = ROOT_TEXT_FIELDS + NESTED_TEXT_FIELDS
KEYWORD_FIELDS = ROOT_KEYWORD_FIELDS + NESTED_KEYWORD_FIELDS
INDEXED_FIELDS = ROOT_FIELDS + NESTED_FIELDS
