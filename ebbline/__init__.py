"""Policy-driven retention for Spark tables: archiving, purging, unified views and history tracking."""

from ebbline.errors import RetentionError
from ebbline.model import Site
from ebbline.operators.rules import Policy, Rule
from ebbline.operators.tiering import Tiers
from ebbline.plans.hooks import Hooks, Marking, Split
from ebbline.plans.policy_store import PolicyStore
from ebbline.plans.runner import RetentionRun
from ebbline.sources.partitioning import Partitioning
from ebbline.sources.warehouse import Warehouse

__all__ = [
    "Hooks",
    "Marking",
    "Partitioning",
    "Policy",
    "PolicyStore",
    "RetentionError",
    "RetentionRun",
    "Rule",
    "Site",
    "Split",
    "Tiers",
    "Warehouse",
]
