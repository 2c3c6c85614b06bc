"""Tests for nested roles and audit capture. All principals and requests are synthetic."""

from datetime import datetime
from pathlib import Path
from shutil import copytree

from rooftree.plans import security
from rooftree.plans.security_sql import CAPTURE_AUDIT
from rooftree.sources.schemas import ACTIVITY_LOG
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import read_rows


def build_security_log(statements: list[tuple]) -> list[tuple]:
    """Build security log rows from (action, principal, role or permission) tuples, all with the same timestamp."""
    return [
        (
            seq,
            datetime(2024, 1, 1),
            action,
            principal,
            "Ann",
            "USER",
            role,
            "t",
            [permission],
        )
        for seq, (action, principal, target) in enumerate(statements)
        for role, permission in [
            (target, None) if isinstance(target, int) else (None, target)
        ]
    ]


def test_permissions_propagate_through_long_role_cycle(spark, make_dir):
    num_roles = 14
    cycle = [("ADD_MEMBER", (role + 1) % num_roles, role) for role in range(num_roles)]
    input_dir = make_dir(
        security_log=build_security_log(
            [*cycle, ("GRANT", 0, "a"), ("ADD_MEMBER", 99, num_roles - 1)]
        )
    )
    expected = [(role, "t", "A", role, 0) for role in range(num_roles)] + [
        (99, "t", "A", num_roles, 0)
    ]
    assert_rows_equal(security.inherited_permissions(spark, input_dir), expected)


def test_permission_holder_is_chosen_by_fewest_hops_then_lowest_id(spark, make_dir):
    memberships = [
        ("ADD_MEMBER", 9, 5),
        ("ADD_MEMBER", 9, 4),
        ("ADD_MEMBER", 4, 1),
        ("ADD_MEMBER", 4, 4),
    ]
    input_dir = make_dir(
        security_log=build_security_log(
            [*memberships, *(("GRANT", role, "a") for role in (1, 4, 5))]
        )
    )
    permissions_df = security.inherited_permissions(spark, input_dir).select(
        "principal_id", "hops", "holder_id"
    )
    assert_rows_equal(permissions_df, [(1, 0, 1), (4, 0, 4), (5, 0, 5), (9, 1, 4)])


def test_drop_role_removes_only_previously_added_members(spark, make_dir):
    statements = [
        ("ADD_MEMBER", 1, 7),
        ("ADD_MEMBER", 7, 8),
        ("DROP_ROLE", None, 7),
        ("ADD_MEMBER", 2, 7),
    ]
    members_df = security.role_members(
        spark, make_dir(security_log=build_security_log(statements))
    )
    assert_rows_equal(members_df.drop("added_at"), [(8, 7), (7, 2)])


def test_permission_report_filters_by_principal_name(spark, make_dir):
    statements = [
        ("CREATE", 1, None),
        ("GRANT", 1, "a"),
        ("GRANT", 1, "b"),
        ("REVOKE", 1, "B"),
        ("REVOKE", 1, "c"),
    ]
    report_df = security.permission_report(
        spark, make_dir(security_log=build_security_log(statements)), "ANN"
    )
    assert_rows_equal(report_df, [(1, "Ann", "USER", "t", "A", "GRANT")])


def test_capture_audit_is_idempotent(spark, awkward_dir, make_dir, out):
    security.capture_audit(
        spark,
        make_dir(activity_log=read_rows(awkward_dir, ACTIVITY_LOG)[:200]),
        out.root,
    )
    for _ in range(2):
        audit_df = security.capture_audit(spark, awkward_dir, out.root)
        assert_matches_sql(audit_df, CAPTURE_AUDIT, awkward_dir)
    partition_names = {
        path.name
        for path in Path(out.root, security.AUDIT_FOLDER).iterdir()
        if path.is_dir()
    }
    assert partition_names == {
        f"audit_day={row.audit_day}" for row in audit_df.collect()
    }


def test_capture_audit_ignores_uncommitted_output_from_killed_run(
    spark, awkward_dir, out
):
    committed_dir = Path(
        security.capture_audit(spark, awkward_dir)
        .inputFiles()[0]
        .removeprefix("file://")
    ).parent
    # Hadoop stages a finished task's files here until the whole job commits.
    uncommitted_dir = Path(
        out.root,
        security.AUDIT_FOLDER,
        "_temporary",
        "0",
        "task_0001_m_000000",
        committed_dir.name,
    )
    copytree(committed_dir, uncommitted_dir)
    assert_matches_sql(
        security.capture_audit(spark, awkward_dir, out.root), CAPTURE_AUDIT, awkward_dir
    )
