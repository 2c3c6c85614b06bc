"""Build a database's audit trail and compare it with the granted permissions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.operators.access import (
    ENTITLEMENT_KEY,
    STATEMENT_ORDER,
    get_direct_grants,
    explode_permission_statements,
)
from rooftree.operators.joins import skew_join
from rooftree.operators.ordered import as_of_join

# Commands that are audited for all principals.
AUDITED_ACTIONS = ("SELECT", "INSERT", "UPDATE", "DELETE", "EXECUTE")


def filter_audited_requests(activity: DataFrame, database: str) -> DataFrame:
    """Return the audited requests for a database, matching its name and the command case-insensitively.

    Redelivered requests are not deduplicated. Callers that count rows apply ``distinct`` after selecting their
    columns, so long statement texts are shuffled only when needed.
    """
    is_audited = (F.lower("database_name") == database.lower()) & F.upper(
        "command"
    ).isin(*AUDITED_ACTIONS)
    return activity.filter(is_audited).select(
        "request_id",
        F.col("logged_at").cast("date").alias("audit_day"),
        "logged_at",
        "session_id",
        "principal_id",
        F.upper("command").alias("action_name"),
        "securable",
        "statement_text",
    )


def summarise_by_day(requests: DataFrame) -> DataFrame:
    """Compute exact counts per day and action. Distinct values are spread over all tasks, so busy days cause no skew."""
    return requests.groupBy("audit_day", "action_name").agg(
        F.count_distinct("request_id").alias("requests"),
        F.count_distinct("principal_id").alias("principals"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(F.lower("securable")).alias("securables"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )


def _to_permission_usage(requests: DataFrame) -> DataFrame:
    """Map each request to the entitlement key of the permission it uses."""
    return requests.select(
        "request_id",
        "logged_at",
        "principal_id",
        F.col("securable").alias("logged_securable"),
        F.lower("securable").alias("securable"),
        F.col("action_name").alias("permission"),
    )


def find_unauthorised_requests(
    requests: DataFrame, security_log: DataFrame
) -> DataFrame:
    """Return the requests whose permission had been revoked, or never granted, as of the request time."""
    statements = explode_permission_statements(security_log)
    joined = as_of_join(
        _to_permission_usage(requests).distinct(),
        statements,
        ENTITLEMENT_KEY,
        "logged_at",
        STATEMENT_ORDER,
    )
    return joined.filter(~F.col("is_grant").eqNullSafe(True)).select(
        "request_id",
        "logged_at",
        "principal_id",
        F.col("logged_securable").alias("securable"),
        F.col("permission").alias("action_name"),
        F.when(F.isnull("is_grant"), "never_granted")
        .otherwise("revoked")
        .alias("reason"),
        F.col("issued_at").alias("revoked_at"),
    )


def find_unused_grants(
    requests: DataFrame, security_log: DataFrame, since: Column
) -> DataFrame:
    """Return users' direct grants of audited actions that were not used at or after ``since``. Roles are excluded."""
    grants = get_direct_grants(security_log).filter(
        F.col("permission").isin(*AUDITED_ACTIONS)
    )
    last_used = (
        _to_permission_usage(requests)
        .groupBy(*ENTITLEMENT_KEY)
        .agg(F.max("logged_at").alias("last_used_at"))
    )
    unused = grants.join(last_used, list(ENTITLEMENT_KEY), "left").filter(
        F.isnull("last_used_at") | (F.col("last_used_at") < since)
    )
    roles = security_log.select(
        F.col("role_id").alias("principal_id"), F.lit(True).alias("is_role")
    ).distinct()
    return (
        skew_join(unused, roles, ["principal_id"], "left")
        .filter(F.isnull("is_role"))
        .select(*ENTITLEMENT_KEY, "last_used_at")
    )
