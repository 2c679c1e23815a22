"""Data quality checks and rejected-record reports for catalog maintainers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from reeldex.functions.strict_json import encode_json
from reeldex.jobs import acceptance
from reeldex.operators import extract
from reeldex.operators.audits import audit_links, count_by_rule, get_audit_rules
from reeldex.operators.documents import get_rejected_credits
from reeldex.plans import inputs
from reeldex.search.index import SearchIndex
from reeldex.sources.catalog import read_catalog, read_films
from reeldex.sources.tables import read_analyzer, read_table
from reeldex.workspace import new_scratch_path, save_table


def acceptance_suite(
    spark: SparkSession,
    data_dir: str,
    expected: Mapping[str, Mapping[str, object]] | None = None,
) -> DataFrame:
    """Load a collection and run the acceptance checks; raise if results differ from any ``expected`` values."""
    stored_df = inputs.create_loaded_sync(spark, data_dir).collection.read()
    index = SearchIndex.build(
        stored_df, read_analyzer(spark, data_dir), acceptance.CHECKED_FIELDS
    )
    checks_df = acceptance.run_checks(stored_df, index)
    if expected:
        acceptance.assert_checks_pass(checks_df, expected)
    return checks_df


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents with placeholders, default values, invalid ratings or empty arrays."""
    return count_by_rule(inputs.documents(spark, data_dir), get_audit_rules())


def link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, orphaned and duplicate links that are skipped when building documents."""
    return audit_links(read_catalog(spark, data_dir))


def credit_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the credits excluded from documents, with their rejection reasons."""
    return save_table(
        _load_credit_rejects(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the extract rows and individual person entries that fail validation."""
    return save_table(
        _load_extract_rejects(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rejected credits and rejected extract records into a single report."""
    credit_payload = encode_json(struct("person_id", "full_name", "role"))
    credits_df = _load_credit_rejects(spark, data_dir).select(
        lit("person_film_work"), "id", "reason", credit_payload
    )
    extract_df = _load_extract_rejects(spark, data_dir).select(
        lit("film_extract"), "id", "reason", "payload"
    )
    return credits_df.union(extract_df).toDF("source", "id", "reason", "payload")


def _load_credit_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (
        read_table(spark, data_dir, name) for name in ("person_film_work", "person")
    )
    return get_rejected_credits(read_films(spark, data_dir), *tables)


def _load_extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.get_extract_rejects(
        extract.parse_extract(read_table(spark, data_dir, "film_extract"))
    )
