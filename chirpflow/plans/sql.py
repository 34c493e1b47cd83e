"""All reference SQL by query name."""

from __future__ import annotations

from chirpflow.plans.graph_sql import GRAPH_SQL
from chirpflow.plans.network_sql import NETWORK_SQL
from chirpflow.plans.tags_sql import TAGS_SQL
from chirpflow.plans.text_sql import TEXT_SQL


def reference_sql() -> dict[str, str]:
    return {**GRAPH_SQL, **NETWORK_SQL, **TAGS_SQL, **TEXT_SQL}
