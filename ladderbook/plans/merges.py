"""Merge changes into the stored claim headers and policy dimension.

Each merge publishes the merged table and its change log, ``changes``, in a single commit.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from ladderbook.operators.membership import (
    flag_matches,
    build_bloom_filter,
    likely_matches,
)
from ladderbook.operators.policy_history import (
    get_latest_daily_images,
    dimension_changes,
    policy_dimension,
)
from ladderbook.operators.rows import repartition_for_write
from ladderbook.operators.versions import get_latest_records
from ladderbook.session import materialize
from ladderbook.sources.store import Store

MAX_LAYERS = 16


def store_claims(claims: DataFrame, root: str) -> Store:
    """Publish the latest raw header of each claim as ``claims``, partitioned by accident year."""
    store = Store(claims.sparkSession, root)
    store.publish(
        "claims",
        *repartition_for_write(
            get_latest_records(claims, "claim_id"), ["accident_year"]
        )
    )
    return store


def upsert_claims(updates: DataFrame, root: str) -> Store:
    """Upsert full raw headers into the claims at ``root``, ignoring any older than the stored row.

    Only affected year partitions are rewritten, including those that a claim moves out of.
    """
    store = Store(updates.sparkSession, root)
    claim_files = store.tables["claims"]
    existing_claims = likely_matches(
        store.scan(claim_files), updates, "claim_id"
    ).selectExpr("claim_id", "created_at AS stored_at", "accident_year AS stored_year")
    change_files = store.write(
        "changes",
        get_latest_records(updates, "claim_id")
        .join(existing_claims, "claim_id", "left")
        .filter("stored_at IS NULL OR created_at >= stored_at")
        .selectExpr(
            *claim_files.columns,
            "stored_year",
            "IF(stored_at IS NULL, 'inserted', 'updated') AS action"
        ),
    )
    changes = store.scan(change_files)

    year_rows = (
        changes.selectExpr("explode(array(accident_year, stored_year))")
        .distinct()
        .collect()
    )
    affected_years = [year for (year,) in year_rows]
    merged = (
        store.scan(claim_files.only("accident_year", affected_years))
        .join(changes.select("claim_id"), "claim_id", "left_anti")
        .unionByName(changes.selectExpr(*claim_files.columns))
    )
    rewritten_files = store.write(
        "claims", *repartition_for_write(merged, ["accident_year"])
    )
    store.commit(
        {
            "claims": claim_files.without("accident_year", affected_years)
            + rewritten_files,
            "changes": change_files,
        }
    )
    return store


def read_claims_with_last_action(store: Store) -> DataFrame:
    """Read the stored claims with their action in the last merge: inserted, updated or kept."""
    actions = store.read("changes").select("claim_id", "action")
    return (
        store.read("claims")
        .join(actions, "claim_id", "left")
        .fillna("kept", ["action"])
    )


def store_policy_dimension(changes: DataFrame, root: str) -> Store:
    """Publish the policy ``dimension`` and the latest daily staged ``images`` it is built from.

    A no-op image creates no version, but can start one if another image is backdated before it.
    Merges therefore need the images as well as the dimension.
    """
    store = Store(changes.sparkSession, root)
    image_files = store.write("images", get_latest_daily_images(changes))
    dimension_files = store.write(
        "dimension", policy_dimension(store.scan(image_files))
    )
    store.commit(
        {
            "images": image_files,
            "dimension": replace(dimension_files, layer_key="policy_id"),
        }
    )
    return store


def merge_policy_images(changes: DataFrame, root: str) -> Store:
    """Merge new and backdated staged images into the dimension at ``root``.

    The history of affected policies is rebuilt and written as a new layer over the stored ones.
    Other policies are scanned but not shuffled or rewritten, except when the layers are compacted
    into one every ``MAX_LAYERS`` merges.
    """
    store = Store(changes.sparkSession, root)
    incoming_images = materialize(get_latest_daily_images(changes))
    bloom_filter = materialize(build_bloom_filter(incoming_images, "policy_id"))

    def filter_candidate_policies(df: DataFrame) -> DataFrame:
        return (
            flag_matches(df, "policy_id", bloom_filter, "_wanted")
            .filter("_wanted")
            .drop("_wanted")
        )

    existing_images = materialize(filter_candidate_policies(store.read("images")))
    images_to_insert = incoming_images.join(
        existing_images.select("change_id"), "change_id", "left_anti"
    )
    new_files = store.write(
        "images", images_to_insert.selectExpr(*existing_images.columns)
    )
    new_images = store.scan(new_files)
    affected_ids = new_images.select("policy_id").distinct()
    history = existing_images.join(affected_ids, "policy_id", "left_semi").unionByName(
        new_images
    )
    rebuilt_files = store.write("dimension", policy_dimension(history))

    layers = store.tables["dimension"]
    previous_versions = store.scan(layers, filter_candidate_policies).join(
        affected_ids, "policy_id"
    )
    change_files = store.write(
        "changes", dimension_changes(previous_versions, store.scan(rebuilt_files))
    )
    if len(layers.folders) >= MAX_LAYERS:
        layers = store.write("dimension", store.scan(layers))
    layers = replace(
        layers, folders=layers.folders + rebuilt_files.folders, layer_key="policy_id"
    )
    store.commit(
        store.extended({"images": new_files})
        | {"dimension": layers, "changes": change_files}
    )
    return store
