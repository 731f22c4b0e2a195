"""Find warehouse folders that are no longer referenced.

Expiry is based on version metadata and manifests, not age: published versions reference folders written by the mart
layer, a backfill reuses the other years from older versions, and a stream's initial load stays live indefinitely.
This module deletes nothing. The list is for the storage owner, and is valid only while no job or stream is running.
"""

from ordermill.plans.publish import releases
from ordermill.plans.warehouse import Warehouse
from ordermill.schemas import MART_SCHEMAS
from ordermill.sources.loads import LoadLog


def find_expired_folders(warehouse: Warehouse, keep_releases: int) -> list[str]:
    """Return folders not referenced by the latest ``keep_releases`` releases, the mart layer or a streaming table."""
    if keep_releases < 1:
        raise ValueError("at least the newest release must be kept")
    retained_releases = releases(warehouse.published, keep_releases)
    expired = []
    for name in MART_SCHEMAS:
        mart_table, published_table = warehouse.mart.table(
            name
        ), warehouse.published.table(name)
        min_version = min(
            (release.versions[name] for release in retained_releases), default=0
        )
        live_versions = [
            (published_table, version)
            for version in published_table.versions()
            if version >= min_version
        ]
        live_versions += [
            (mart_table, version) for version in mart_table.versions()[-1:]
        ]
        referenced = {
            folder
            for table, version in live_versions
            for folder in table.needed_folders(version)
        }
        expired += [
            folder
            for table in (published_table, mart_table)
            for folder in table.all_folders()
            if folder not in referenced
        ]

    job_roots = [warehouse.folder.subfolder("streams")]
    deliveries_root = warehouse.folder.subfolder("deliveries")
    for state_folder in map(deliveries_root.subfolder, deliveries_root.names()):
        if state_folder.path == warehouse.delivery_state().path:
            job_roots.append(state_folder)
        else:
            expired.append(state_folder.full_path())
    for job_root in job_roots:
        for job_name in job_root.names():
            expired += LoadLog(
                warehouse.spark, job_root.path_of(job_name), {}
            ).replaced_folders()
    return expired
