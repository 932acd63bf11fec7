"""Batch queries that publish, load, repair and consolidate contacts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.jobs.backfill import backfill_positions
from loadbay.jobs.erasure import ContactStore, apply_erasures, get_erasure_requests
from loadbay.jobs.maintenance import deduplicate_table
from loadbay.jobs.publish import Publisher
from loadbay.jobs.staged_load import LineLoader, export_lines, load_staged
from loadbay.models import contact_match
from loadbay.models.field_classifier import FieldClassifier, unpivot_fields
from loadbay.operators import contacts
from loadbay.operators.offsets import filter_consumed
from loadbay.operators.records import cast_messages_to_text, find_unencodable_fields
from loadbay.operators.repairs import rejoin_split_records
from loadbay.plans.inputs import contact_topic, held_out
from loadbay.plans.workspace import LOAD_TIME, Workspace
from loadbay.schemas import CONTACT_FIELDS, CONTACT_TOPIC
from loadbay.sources.datasets import read_table
from loadbay.sources.staging import StagingArea
from loadbay.sources.synthetic import generate_contacts
from loadbay.sources.topics import FolderTopic
from loadbay.storage import materialize

TOPIC_START = datetime(2024, 3, 4, tzinfo=UTC)
FIRST_LOAD_TIME = datetime(2024, 3, 18, tzinfo=UTC)


def _read_contact_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contact_records")


def _read_outbound_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outbound_contacts")


def contact_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish outbound contacts to a new single-partition topic and return its messages."""
    workspace = Workspace.new(spark, "contact-publish")
    topic = FolderTopic(workspace.folder / "broker", CONTACT_TOPIC)
    publish = Publisher(
        topic, workspace.namespace.table("rejected_contacts"), order_by="contact_id"
    )
    publish(_read_outbound_contacts(spark, data_dir))
    return cast_messages_to_text(topic.read())


def contact_publish_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outbound contact fields that cannot be encoded in a delimited record."""
    return find_unencodable_fields(
        _read_outbound_contacts(spark, data_dir), "contact_id"
    )


def contact_table_synthesize(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate synthetic contacts with the same row count as the outbound table."""
    return generate_contacts(
        spark, _read_outbound_contacts(spark, data_dir).count(), seed
    )


def staged_contacts_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load staged lines and return the contact table.

    The load runs twice: the first run drains the staging area, so the second is a no-op.
    """
    workspace = Workspace.new(spark, "staged-load")
    staging = StagingArea(workspace.folder / "staging")
    staging.add(read_table(spark, data_dir, "staged_lines"))
    target = workspace.copy_of(data_dir, "contact_records")
    loader = LineLoader(
        target, workspace.namespace.table("quarantine"), load_time=load_time
    )
    for _ in range(2):
        load_staged(staging, loader)
    return target.read()


def staged_torn_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble staged records that were split across two lines."""
    return rejoin_split_records(read_table(spark, data_dir, "staged_lines"))


def contact_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export contacts to a staging area in two batches, older first, and return its lines."""
    workspace = Workspace.new(spark, "text-export")
    staging = StagingArea(workspace.folder / "export")
    rejects = workspace.namespace.table("rejected_contacts")
    is_older = F.col("date_created") < TOPIC_START
    for batch_filter in (is_older, ~is_older):
        export_lines(
            _read_contact_records(spark, data_dir).filter(batch_filter),
            staging,
            rejects,
        )
    return staging.read().select("line_text")


def contact_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append outbound contacts in two batches and return their gapless surrogate keys."""
    target = Workspace.new(spark, "surrogate-keys").copy_of(data_dir, "contact_records")
    is_first_batch = F.col("created_at") < FIRST_LOAD_TIME
    for batch_filter, load_time in (
        (is_first_batch, FIRST_LOAD_TIME),
        (~is_first_batch, LOAD_TIME),
    ):
        batch_df = (
            _read_outbound_contacts(spark, data_dir)
            .filter(batch_filter)
            .drop("created_at")
        )
        target.load(batch_df, load_time=load_time, order_by="contact_id", widen=True)
    return (
        target.read()
        .select("contact_id", "id", "date_created")
        .dropna(subset="contact_id")
    )


def contact_table_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the contact table and return each row with its count of removed duplicates."""
    workspace = Workspace.new(spark, "contact-dedup")
    table = workspace.copy_of(data_dir, "contact_records")
    duplicates_table = workspace.namespace.table("removed_rows")
    deduplicate_table(table, CONTACT_FIELDS, duplicates_table)
    grouped_duplicates = duplicates_table.read().groupBy(F.col("kept_id").alias("id"))
    counts_df = grouped_duplicates.agg(F.count("*").alias("removed_rows"))
    return table.read().join(counts_df, "id", "left").fillna({"removed_rows": 0})


def contact_position_backfill(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the contact table with topic offsets backfilled and missing messages restored."""
    target = Workspace.new(spark, "position-backfill").copy_of(
        data_dir, "contact_records"
    )
    progress_df = read_table(spark, data_dir, "consumer_progress")
    for _ in range(2):
        messages_df = filter_consumed(
            contact_topic(spark, data_dir).read(), progress_df
        )
        backfill_positions(target, messages_df, load_time)
    return target.read()


def contact_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to loaded, outbound and staged contacts and return the erasure log."""
    workspace = Workspace.new(spark, "erasure")
    stores = (
        ContactStore(workspace.copy_of(data_dir, "contact_records")),
        ContactStore(
            workspace.copy_of(data_dir, "outbound_contacts"), row_id="contact_id"
        ),
        ContactStore.of_lines(workspace.copy_of(data_dir, "staged_lines")),
    )
    requests_df = get_erasure_requests(contact_topic(spark, data_dir).read())
    erasure_log = workspace.namespace.table("erasure_log")
    for store in 2 * stores:
        apply_erasures(store, requests_df, erasure_log)
    return erasure_log.read()


def contact_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all loaded contacts for comparison."""
    return contacts.standardize_contacts(_read_contact_records(spark, data_dir))


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each loaded contact to an identity cluster linked by shared emails or phones."""
    return contacts.cluster_identities(_read_contact_records(spark, data_dir))


def contact_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the golden record table, also storing the row-to-master ID mapping."""
    namespace = Workspace.new(spark, "golden-records").namespace
    records_df = _read_contact_records(spark, data_dir)
    mapping_table = namespace.table("contact_master_ids")
    master_table = namespace.table("contact_masters")
    clusters_df = contacts.cluster_identities(records_df)
    mapping_table.replace(clusters_df.selectExpr("id", "cluster_id AS master_id"))
    master_table.replace(
        contacts.build_golden_records(records_df, mapping_table.read())
    )
    return master_table.read()


def contact_typo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of loaded contacts with a total name and address edit distance of 1 or 2."""
    return contacts.find_typo_pairs(_read_contact_records(spark, data_dir))


def contact_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a match model with a 20% holdout, then score every review pair."""
    folder = Workspace.new(spark, "match-model").folder
    pairs_df = read_table(spark, data_dir, "contact_pair_reviews").select(
        "*", held_out("pair_id")
    )
    features_df = contact_match.compare_pairs(
        pairs_df, _read_contact_records(spark, data_dir)
    )
    features_df = materialize(features_df, folder / "compared")
    model = contact_match.train_match_model(
        features_df.filter("NOT held_out"), folder / "model"
    )
    scored_df = contact_match.score_pairs(features_df, model)
    return scored_df.select("pair_id", "held_out", "match_score", "predicted_match")


def contact_field_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and predict which field each non-empty contact value belongs to."""
    records_df = _read_contact_records(spark, data_dir).select("*", held_out("id"))
    values_df = unpivot_fields(records_df, ["id", "held_out"], CONTACT_FIELDS)
    classifier = FieldClassifier.train(values_df.filter("NOT held_out"), CONTACT_FIELDS)
    return classifier.predict(values_df).select(
        "id", "field_name", "held_out", "predicted_field"
    )
