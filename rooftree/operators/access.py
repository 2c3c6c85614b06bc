"""Derive current permissions from the log of access control statements. For reporting only; nothing is enforced.

The latest statement per key determines the final state, so the log is replayed with an aggregation rather than a loop.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.concurrency import run_concurrently
from rooftree.operators.joins import broadcast_if_small, find_hot_keys, skew_join
from rooftree.operators.rows import keep_first, keep_last
from rooftree.session import get_write_partitions
from rooftree.sources.scratch import checkpoint_reliably, staged

STATEMENT_ORDER = ("issued_at", "seq")
ENTITLEMENT_KEY = ("principal_id", "securable", "permission")

# Number of role nesting levels to traverse between checkpoints.
HOPS_PER_CHECKPOINT = 4


def explode_permission_statements(security_log: DataFrame) -> DataFrame:
    """Explode GRANT and REVOKE statements to one row per permission, normalising case and dropping null keys."""
    statements = security_log.filter(
        F.col("action_name").isin("GRANT", "REVOKE")
    ).withColumn("listed", F.explode("permissions"))
    return statements.select(
        "principal_id",
        F.lower("securable").alias("securable"),
        F.upper("listed").alias("permission"),
        *STATEMENT_ORDER,
        (F.col("action_name") == "GRANT").alias("is_grant"),
    ).dropna(subset=ENTITLEMENT_KEY)


def get_direct_grants(security_log: DataFrame) -> DataFrame:
    """Return the permissions whose latest statement is a GRANT, with the time of that grant."""
    latest = keep_last(
        explode_permission_statements(security_log), ENTITLEMENT_KEY, STATEMENT_ORDER
    )
    return latest.filter("is_grant").select(
        *ENTITLEMENT_KEY, F.col("issued_at").alias("granted_at")
    )


def get_principals(security_log: DataFrame) -> DataFrame:
    """Return the name and type of each user or role, taken from its latest CREATE statement."""
    create_statements = security_log.filter(F.col("action_name") == "CREATE").dropna(
        subset="principal_id"
    )
    principals = create_statements.select(
        "principal_id", "principal_name", "type_desc", *STATEMENT_ORDER
    )
    return keep_last(principals, ["principal_id"], STATEMENT_ORDER).drop(
        *STATEMENT_ORDER
    )


def get_active_memberships(security_log: DataFrame) -> DataFrame:
    """Return the direct memberships added after both their latest DROP_MEMBER and their role's latest DROP_ROLE."""
    action = F.col("action_name")
    log_position = F.struct(*STATEMENT_ORDER)
    statements = security_log.filter(action.isin("ADD_MEMBER", "DROP_MEMBER")).dropna(
        subset=["role_id", "principal_id"]
    )
    changes = statements.select(
        "role_id",
        "principal_id",
        (action == "ADD_MEMBER").alias("is_add"),
        *STATEMENT_ORDER,
    )
    added = keep_last(changes, ["role_id", "principal_id"], STATEMENT_ORDER).filter(
        "is_add"
    )
    dropped_roles = (
        security_log.filter(action == "DROP_ROLE")
        .groupBy("role_id")
        .agg(F.max(log_position).alias("dropped"))
    )
    return (
        skew_join(added, dropped_roles, ["role_id"], "left")
        .filter(F.isnull("dropped") | (log_position > F.col("dropped")))
        .select("role_id", "principal_id", F.col("issued_at").alias("added_at"))
    )


def resolve_inherited_permissions(
    grants: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return every permission a principal holds, either directly or through roles nested to any depth.

    ``hops`` is the length of the shortest membership path, and ``holder_id`` is the lowest grantee id at that distance.
    Permissions are propagated between roles until convergence, then once to all members. The transitive closure of
    roles is never materialised, so the cost of a dense or cyclic role graph is bounded by the permissions propagated.
    """
    spark = grants.sparkSession
    # Each edge fans out to all of its role's permissions, so spread the edges evenly across partitions to avoid skew.
    repartitioned = memberships.repartition(
        get_write_partitions(spark), "role_id", "principal_id"
    )
    direct_grants, edges = run_concurrently(
        spark,
        lambda: checkpoint_reliably(
            grants.selectExpr(
                *ENTITLEMENT_KEY, "0 AS hops", "principal_id AS holder_id"
            )
        ),
        lambda: checkpoint_reliably(
            repartitioned.selectExpr("role_id", "principal_id", "1 AS length")
        ),
    )
    hot_keys = find_hot_keys(edges, ["role_id"])
    return _keep_shortest_path(
        direct_grants.unionByName(
            _propagate_permissions(
                _resolve_role_permissions(direct_grants, edges, hot_keys),
                edges,
                hot_keys,
            )
        )
    )


def _propagate_permissions(
    permissions: DataFrame, edges: DataFrame, hot_keys: Sequence[str]
) -> DataFrame:
    inherited = skew_join(
        edges,
        permissions.withColumnRenamed("principal_id", "role_id"),
        ["role_id"],
        "inner",
        hot_keys,
    )
    return inherited.selectExpr(*ENTITLEMENT_KEY, "hops + length AS hops", "holder_id")


def _keep_shortest_path(permissions: DataFrame) -> DataFrame:
    return keep_first(permissions, ENTITLEMENT_KEY, ["hops", "holder_id"])


def _resolve_role_permissions(
    direct_grants: DataFrame, edges: DataFrame, hot_keys: Sequence[str]
) -> DataFrame:
    """Resolve each role's permissions with a breadth-first search that propagates only the current frontier."""
    roles = edges.selectExpr("role_id AS principal_id").distinct()
    # Zero-length self-loops make each hop retain the permissions already reached.
    self_loops = roles.selectExpr(
        "principal_id AS role_id", "principal_id", "0 AS length"
    )
    resolved = frontier = direct_grants.join(roles, "principal_id", "left_semi")
    with staged(
        edges.join(roles, "principal_id", "left_semi").unionByName(self_loops)
    ) as staged_edges:
        role_edges = broadcast_if_small(staged_edges)
        for depth in count(HOPS_PER_CHECKPOINT, HOPS_PER_CHECKPOINT):
            for _ in range(HOPS_PER_CHECKPOINT - 1):
                frontier = _keep_shortest_path(
                    _propagate_permissions(frontier, role_edges, hot_keys)
                )
            resolved = checkpoint_reliably(
                _keep_shortest_path(
                    resolved.unionByName(
                        _propagate_permissions(frontier, role_edges, hot_keys)
                    )
                )
            )
            frontier = resolved.filter(F.col("hops") == depth)
            if frontier.isEmpty():
                break
    return resolved
