-- One row per user with wrapped roles, groups, cost class and staff flag.
SELECT u.fqdn, u.id AS user_id, u.name, u.email, u.company_name,
       (SELECT ';' || string_agg(DISTINCT r.name, ';' ORDER BY r.name) || ';' FROM memberships m
        JOIN roles r ON r.fqdn = m.fqdn AND r.id = m.target_id
        WHERE m.kind = 'user_role' AND m.fqdn = u.fqdn AND m.owner_id = u.id) AS user_roles,
       (SELECT string_agg(g.label, ';' ORDER BY g.label) FROM memberships m
        JOIN group_defs g ON g.fqdn = m.fqdn AND g.id = m.target_id
        WHERE m.kind = 'user_group' AND m.fqdn = u.fqdn AND m.owner_id = u.id AND g.label IS NOT NULL) AS user_groups,
       EXISTS (SELECT 1 FROM accounts a WHERE a.fqdn = u.fqdn AND a.id = u.account_id AND a.unit_cost >= 1) AS metered,
       coalesce(lower(u.email) LIKE '%@fleetops.example', false) AS internal
FROM fleet_users u
