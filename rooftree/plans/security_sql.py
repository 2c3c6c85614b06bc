"""DuckDB SQL equivalents of the access control and audit jobs."""

_ACTIONS = "('SELECT', 'INSERT', 'UPDATE', 'DELETE', 'EXECUTE')"

_STATEMENTS = """
SELECT * FROM (SELECT principal_id, lower(securable) AS securable, upper(unnest(permissions)) AS permission,
                      action_name, issued_at, seq
               FROM security_log WHERE action_name IN ('GRANT', 'REVOKE'))
WHERE principal_id NOTNULL AND securable NOTNULL AND permission NOTNULL
"""

REPLAY_GRANTS = f"""
SELECT principal_id, securable, permission, issued_at AS granted_at FROM ({_STATEMENTS})
QUALIFY row_number() OVER (PARTITION BY principal_id, securable, permission ORDER BY issued_at DESC, seq DESC) = 1
        AND action_name = 'GRANT'
"""

ROLE_MEMBERS = """
SELECT role_id, principal_id, max(issued_at) AS added_at FROM security_log a
WHERE action_name = 'ADD_MEMBER' AND role_id NOTNULL AND principal_id NOTNULL AND NOT EXISTS (
    SELECT 1 FROM security_log d
    WHERE d.role_id = a.role_id AND (d.issued_at, d.seq) > (a.issued_at, a.seq)
      AND (d.action_name = 'DROP_ROLE' OR (d.action_name = 'DROP_MEMBER' AND d.principal_id = a.principal_id)))
GROUP BY role_id, principal_id
"""

PERMISSION_REPORT = f"""
SELECT principal_id, principal_name, type_desc, g.securable, permission, 'GRANT' AS state_desc
FROM (SELECT * FROM security_log WHERE action_name = 'CREATE'
      QUALIFY row_number() OVER (PARTITION BY principal_id ORDER BY issued_at DESC, seq DESC) = 1)
JOIN ({REPLAY_GRANTS}) g USING (principal_id) WHERE lower(principal_name) = 'admin_user'
"""

INHERITED_PERMISSIONS = f"""
WITH RECURSIVE members AS MATERIALIZED ({ROLE_MEMBERS}), grants AS MATERIALIZED ({REPLAY_GRANTS}),
reach(principal_id, holder_id, hops) AS (
    SELECT DISTINCT principal_id, principal_id, 0 FROM grants
    UNION
    SELECT m.principal_id, holder_id, hops + 1 FROM reach r JOIN members m ON m.role_id = r.principal_id
    WHERE hops < (SELECT count(DISTINCT role_id) FROM members)
)
SELECT r.principal_id, securable, permission, hops, holder_id FROM reach r JOIN grants g ON g.principal_id = holder_id
QUALIFY row_number() OVER (PARTITION BY r.principal_id, securable, permission ORDER BY hops, holder_id) = 1
"""

CAPTURE_AUDIT = f"""
SELECT DISTINCT request_id, logged_at::DATE AS audit_day, logged_at, session_id, principal_id,
       upper(command) AS action_name, securable, statement_text
FROM activity_log WHERE lower(database_name) = 'listings_db' AND upper(command) IN {_ACTIONS}
"""

AUDIT_SUMMARY = f"""
SELECT audit_day, action_name, count(*) AS requests, count(DISTINCT principal_id) AS principals,
       count(DISTINCT session_id) AS sessions, count(DISTINCT lower(securable)) AS securables,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM ({CAPTURE_AUDIT}) GROUP BY audit_day, action_name
"""

AUDIT_WITHOUT_GRANT = f"""
SELECT request_id, logged_at, a.principal_id, a.securable, a.action_name,
       if(s.seq IS NULL, 'never_granted', 'revoked') AS reason, issued_at AS revoked_at
FROM ({CAPTURE_AUDIT}) a LEFT JOIN ({_STATEMENTS}) s
     ON s.principal_id = a.principal_id AND s.securable = lower(a.securable) AND permission = a.action_name
        AND issued_at <= logged_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY issued_at DESC, seq DESC) = 1
        AND s.action_name IS DISTINCT FROM 'GRANT'
"""

UNUSED_GRANTS = f"""
SELECT g.principal_id, g.securable, permission, max(logged_at) AS last_used_at
FROM ({REPLAY_GRANTS}) g LEFT JOIN ({CAPTURE_AUDIT}) a
     ON a.principal_id = g.principal_id AND lower(a.securable) = g.securable AND action_name = permission
WHERE permission IN {_ACTIONS} AND NOT EXISTS (SELECT 1 FROM security_log WHERE role_id = g.principal_id)
GROUP BY ALL HAVING count(*) FILTER (WHERE logged_at >= TIMESTAMP '2024-10-03') = 0
"""
