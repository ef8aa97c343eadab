"""Refresh the three tables published under stable names for downstream teams.

Consumers need only the output directory: ``Store(spark, folder).open(name)`` returns a consistent snapshot,
never a mix of old and new rows. ``Store.share`` also registers a catalog name that tracks the latest version.
"""

import hashlib

from laneledger.loading.master import update_master
from laneledger.operators.calendar import DEFAULT_YEARS, YearPair
from laneledger.plans.costing.queries import (
    DEFAULT_AS_OF,
    COSTING_SOURCES,
    lane_cost_waterfall,
    lane_mix_waterfall,
    build_waterfall_facts,
)
from laneledger.session import run_concurrently
from laneledger.sources.store import Store
from laneledger.sources.tables import Tables


def update_shared_results(
    store: Store,
    tables: Tables,
    *,
    as_of: str = DEFAULT_AS_OF,
    years: YearPair = DEFAULT_YEARS,
    rebuild: bool = False
) -> None:
    """Refresh ``shipment_master`` and both waterfalls from the source files of ``tables``.

    The master is updated incrementally for the loads referenced in new files. A waterfall is rebuilt if any of its
    input files or parameters have changed. Set ``rebuild`` to force a full refresh of all three tables.
    """
    fingerprint = hashlib.sha256(
        repr((tables.files(*COSTING_SOURCES), as_of, years)).encode()
    ).hexdigest()

    def update_waterfalls() -> None:
        waterfall_queries = {
            query.__name__: query for query in (lane_cost_waterfall, lane_mix_waterfall)
        }
        stale_names = [
            name
            for name in waterfall_queries
            if rebuild or store.table(name).stamp() != fingerprint
        ]
        if not stale_names:
            return
        facts = build_waterfall_facts(tables, as_of, years)

        def publish(name: str) -> None:
            store.publish(
                name,
                waterfall_queries[name](store.spark, facts, as_of=as_of, years=years),
                stamp=fingerprint,
            )

        run_concurrently(store.spark, publish, stale_names)

    tasks = (
        lambda: update_master(store.table("shipment_master"), tables, rebuild=rebuild),
        update_waterfalls,
    )
    run_concurrently(store.spark, lambda task: task(), tasks)
