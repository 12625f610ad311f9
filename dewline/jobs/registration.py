"""Register and update sites and devices. Ingestion does neither, so register devices first."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dewline.concurrency import run_concurrently
from dewline.operators.constraints import (
    accepted,
    enforce_columns,
    flag_orphans,
    reject_rows,
    refuse_orphans,
    refused,
)
from dewline.operators.registry import (
    as_new_entries,
    validate_devices,
    validate_sites,
    with_changes,
)
from dewline.operators.versions import first_per_key
from dewline.schemas import SITES
from dewline.sources.store import Store
from dewline.sources.table import Table


def register_sites(store: Store, requests: DataFrame, as_of: datetime) -> None:
    """Insert the earliest valid request for each new ``site_ref``. Existing sites are unchanged.

    Invalid requests are quarantined in ``refused_site_requests`` and do not block valid ones.
    """
    _insert_registry_entries(
        store, store.sites, "site_requests", validate_sites(requests), as_of
    )


def register_devices(store: Store, requests: DataFrame, as_of: datetime) -> None:
    """Insert the earliest valid request for each new MAC. Its site, if any, must be registered.

    Invalid requests are quarantined in ``refused_device_requests`` and do not block valid ones.
    """
    validated = validate_devices(requests, store.sites.read(), spread_by="request_id")
    _insert_registry_entries(store, store.devices, "device_requests", validated, as_of)


def update_sites(store: Store, requests: DataFrame, as_of: datetime) -> None:
    """Update each site's name and description from its latest valid request, including nulls.

    Requests with an unknown site or an overlong name are quarantined in ``refused_site_updates``.
    """
    flagged = _reject_unregistered(requests, store.sites, "unknown_site")
    validated = enforce_columns(flagged, StructType([SITES["site_name"]]))
    _update_registry(store, store.sites, "site_updates", validated, as_of)


def update_devices(store: Store, requests: DataFrame, as_of: datetime) -> None:
    """Assign each device to the site in its latest valid request. A null site unassigns it.

    Requests with an unknown device or site are quarantined in ``refused_device_updates``.
    """
    flagged = _reject_unregistered(requests, store.devices, "unknown_device")
    with_orphan_flag = flag_orphans(
        flagged, store.sites.read(), "site_ref", spread_by="request_id"
    )
    _update_registry(
        store,
        store.devices,
        "device_updates",
        refuse_orphans(with_orphan_flag, "unknown_site"),
        as_of,
    )


def _reject_unregistered(
    requests: DataFrame, registry: Table, reason: str
) -> DataFrame:
    (key,) = registry.spec.key
    flagged = flag_orphans(requests, registry.read(), key, spread_by="request_id")
    return reject_rows(flagged, **{reason: f"is_orphan OR {key} IS NULL"}).drop(
        "is_orphan"
    )


def _update_registry(
    store: Store, registry: Table, source: str, validated: DataFrame, as_of: datetime
):
    """Apply updates by rewriting the registry, so its many readers avoid a merge on read."""
    (key,) = registry.spec.key
    latest_requests = first_per_key(accepted(validated), [key], "request_id DESC").drop(
        "request_id"
    )
    apply_updates = partial(with_changes, changes=latest_requests, key=key, as_of=as_of)
    run_concurrently(
        store.spark,
        partial(registry.rewrite, registry.folders(), apply_updates),
        partial(store.set_aside, source, refused(validated), ("request_id",)),
    )


def _insert_registry_entries(
    store: Store, registry: Table, source: str, validated: DataFrame, as_of: datetime
):
    (key,) = registry.spec.key
    earliest_requests = first_per_key(accepted(validated), [key], "request_id")
    run_concurrently(
        store.spark,
        partial(
            registry.insert_new,
            earliest_requests,
            partial(as_new_entries, key=key, as_of=as_of),
        ),
        partial(store.set_aside, source, refused(validated), ("request_id",)),
    )
