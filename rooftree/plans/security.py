"""Database access control reports and audit trail jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.times import days, timestamp_literal
from rooftree.operators import access, audit
from rooftree.operators.joins import skew_join, prefilter_by_keys
from rooftree.plans.backups import LISTINGS_DATABASE
from rooftree.sources.audit_folder import AuditFolder
from rooftree.sources.schemas import ACTIVITY_LOG, SECURITY_LOG
from rooftree.sources.scratch import resolve_output_dir
from rooftree.sources.warehouse import Warehouse

AUDIT_FOLDER = "audit"


def _read_security_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(SECURITY_LOG)


def _read_audited_requests(
    spark: SparkSession, data_dir: str, database: str
) -> DataFrame:
    return audit.filter_audited_requests(
        Warehouse(spark, data_dir).read(ACTIVITY_LOG), database
    )


def replay_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the permissions in effect after replaying all grants and revokes."""
    return access.get_direct_grants(_read_security_log(spark, data_dir))


def role_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active role memberships after replaying all add-member, drop-member and drop-role events."""
    return access.get_active_memberships(_read_security_log(spark, data_dir))


def permission_report(
    spark: SparkSession, data_dir: str, principal_name: str = "admin_user"
) -> DataFrame:
    """Report the type and direct permissions of every principal matching ``principal_name`` (case-insensitive)."""
    log = _read_security_log(spark, data_dir)
    name_matches = F.lower("principal_name") == principal_name.lower()
    log = prefilter_by_keys(
        log,
        log.filter(name_matches).select("principal_id").distinct(),
        ["principal_id"],
    )
    principals = access.get_principals(log).filter(name_matches)
    return skew_join(
        access.get_direct_grants(log), principals, ["principal_id"], "inner"
    ).select(
        "principal_id",
        "principal_name",
        "type_desc",
        "securable",
        "permission",
        F.lit("GRANT").alias("state_desc"),
    )


def inherited_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each user's or role's effective permissions through arbitrarily nested roles, with the grant holder."""
    log = _read_security_log(spark, data_dir)
    return access.resolve_inherited_permissions(
        access.get_direct_grants(log), access.get_active_memberships(log)
    )


def capture_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str = LISTINGS_DATABASE,
) -> DataFrame:
    """Idempotently append a database's read, write and execute requests to ``audit``. Return the full audit trail."""
    audit_folder = AuditFolder(
        spark, f"{resolve_output_dir(spark, out_dir)}/{AUDIT_FOLDER}"
    )
    audit_folder.record(_read_audited_requests(spark, data_dir, database))
    return audit_folder.read()


def audit_summary(
    spark: SparkSession, data_dir: str, database: str = LISTINGS_DATABASE
) -> DataFrame:
    """Count audited requests, principals, sessions and securables per day and action."""
    return audit.summarise_by_day(_read_audited_requests(spark, data_dir, database))


def audit_without_grant(
    spark: SparkSession, data_dir: str, database: str = LISTINGS_DATABASE
) -> DataFrame:
    """Find audited requests for which the principal held no direct grant at request time."""
    return audit.find_unauthorised_requests(
        _read_audited_requests(spark, data_dir, database),
        _read_security_log(spark, data_dir),
    )


def unused_grants(
    spark: SparkSession,
    data_dir: str,
    database: str = LISTINGS_DATABASE,
    as_of: str | None = None,
    idle_days: int = 90,
) -> DataFrame:
    """List revocation candidates: users' direct grants unused for ``idle_days`` as of ``as_of`` (default: now)."""
    cutoff = timestamp_literal(as_of) - days(idle_days)
    return audit.find_unused_grants(
        _read_audited_requests(spark, data_dir, database),
        _read_security_log(spark, data_dir),
        cutoff,
    )
