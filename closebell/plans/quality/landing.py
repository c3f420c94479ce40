"""Data quality checks on landed files before ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.documents import (
    has_json_suffix,
    is_json_object,
    parse_json_object,
)
from closebell.operators.bars import BAR_KEY
from closebell.operators.keys import anti_join
from closebell.operators.timeline import assign_range_slices, number_rows
from closebell.schemas import BAR, ENVELOPE, STRING, struct
from closebell.sources.feeds import BARS, TICKERS
from closebell.sources.lake import Lake
from closebell.sources.scratch import materialize
from closebell.sources.tables import read_table, read_tables

MALFORMED_FILES = struct(feed=STRING, file_name=STRING, body=STRING)

# Maps Spark variant type names to JSON types; all other types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def union_feeds(bar_files: DataFrame, ticker_files: DataFrame) -> DataFrame:
    """Return the ``feed``, ``file_name`` and ``body`` of every landed file from both feeds."""
    bars = bar_files.select(F.lit(BARS.name).alias("feed"), "file_name", "body")
    return bars.union(ticker_files.select(F.lit(TICKERS.name), "file_name", "body"))


def classify_files(files: DataFrame) -> DataFrame:
    """Classify each file as ignored, malformed, no_results, empty, count_mismatch or ok.

    ``body`` is retained only for malformed files.
    """
    is_json_file = has_json_suffix(F.col("file_name"))
    envelope = parse_json_object(F.col("body"), ENVELOPE)
    record_count = F.array_size("envelope.results").cast("long")
    declared_count = F.col("envelope.count")
    validation_status = (
        F.when(~is_json_file, "ignored")
        .when(F.isnull("envelope"), "malformed")
        .when(record_count.isNull(), "no_results")
        .when(record_count == 0, "empty")
        .when(~record_count.eqNullSafe(declared_count), "count_mismatch")
        .otherwise("ok")
    )
    return files.withColumn("envelope", F.when(is_json_file, envelope)).select(
        "feed",
        "file_name",
        validation_status.alias("verdict"),
        record_count.alias("records"),
        declared_count.alias("declared_count"),
        "envelope.status",
        F.when(validation_status == "malformed", F.col("body")).alias("body"),
    )


def validate_landed_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Quarantine the name and body of each new malformed file, and return validation results for all files."""
    quarantine = lake.table("malformed_files", MALFORMED_FILES)
    results = materialize(classify_files(files))
    malformed = results.filter(F.isnotnull("body")).select(*MALFORMED_FILES.names)
    quarantine.append(anti_join(malformed, quarantine.read(), "feed", "file_name"))
    return results.drop("body")


def reconcile_file_ledger(
    ticker_files: DataFrame, loaded_files: DataFrame
) -> DataFrame:
    """Reconcile landed ticker files with the ledger, marking each as loaded, pending or gone (in the ledger only)."""
    json_files = ticker_files.filter(has_json_suffix(F.col("file_name"))).select(
        "file_name",
        "landed_at",
        F.octet_length("body").cast("long").alias("size_bytes"),
    )
    ledger_counts = loaded_files.groupBy(F.col("filename").alias("file_name")).count()
    state = (
        F.when(F.isnull("landed_at"), "gone")
        .when(F.isnull("count"), "pending")
        .otherwise("loaded")
    )
    return json_files.join(ledger_counts, "file_name", "full").select(
        "file_name",
        state.alias("state"),
        F.coalesce("count", F.lit(0)).alias("ledger_entries"),
        "landed_at",
        "size_bytes",
    )


def _type_name(variant_column: str) -> Column:
    """Return a variant's base type name, without element types, fields or precision."""
    return F.substring_index(
        F.substring_index(F.schema_of_variant(variant_column), "<", 1), "(", 1
    )


def _json_type(type_column: str) -> Column:
    type_map = F.create_map(
        *(F.lit(name) for entry in _JSON_TYPES.items() for name in entry)
    )
    return F.coalesce(F.try_element_at(type_map, type_column), F.lit("number"))


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report each field and JSON type observed in the feeds, and whether the ingestion schemas declare the field."""
    map_type = "map<string,variant>"
    document = F.when(is_json_object(F.col("body")), F.try_parse_json("body"))
    envelope = F.array(F.try_variant_get("document", "$", map_type))
    records = F.coalesce(
        F.try_variant_get("document", "$.results", f"array<{map_type}>"), F.array()
    )
    declared_fields = [
        f"{feed.name}/{level}/{field}"
        for feed in (BARS, TICKERS)
        for level, schema in (("envelope", feed.document), ("record", feed.record))
        for field in schema.names
    ]
    return (
        files.filter(has_json_suffix(F.col("file_name")))
        .select("feed", "file_name", document.alias("document"))
        .select(
            "feed",
            "file_name",
            F.posexplode(F.concat(envelope, records)).alias("place", "fields"),
        )
        .select(
            "feed", "file_name", "place", F.explode("fields").alias("field", "value")
        )
        .groupBy(
            "feed",
            "file_name",
            F.when(F.col("place") == 0, "envelope").otherwise("record").alias("level"),
            "field",
            _type_name("value").alias("type_name"),
        )
        .count()
        .groupBy("feed", "level", "field", _json_type("type_name").alias("kind"))
        .agg(
            F.sum("count").alias("occurrences"),
            F.count_distinct("file_name").alias("files"),
        )
        .withColumn(
            "declared", F.concat_ws("/", "feed", "level", "field").isin(declared_fields)
        )
    )


def build_bar_record_lineage(bar_files: DataFrame) -> DataFrame:
    """Return each landed bar record with its source file, position and delivery sequence number per bar key."""
    records = materialize(
        BARS.records(assign_range_slices(bar_files, "landed_at", "file_name"))
    )
    numbered = number_rows(
        records, BAR_KEY, ("landed_at", "file_name", "position"), "delivery"
    )
    return numbered.select("file_name", "position", *BAR.names, "delivery")


def run_landing_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all landed files before loading, and quarantine the malformed ones."""
    files = union_feeds(*read_tables(spark, data_dir, "bar_files", "ticker_files"))
    return validate_landed_files(Lake.sandbox(spark, data_dir), files)


def run_file_ledger_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_file_ledger(
        *read_tables(spark, data_dir, "ticker_files", "loaded_files")
    )


def run_schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect_schema_drift(
        union_feeds(*read_tables(spark, data_dir, "bar_files", "ticker_files"))
    )


def run_bar_record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_bar_record_lineage(read_table(spark, data_dir, "bar_files"))
