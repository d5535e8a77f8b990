-- Comma-joined role names per user name, one entry per link row.
SELECT u.fqdn, u.name AS username, string_agg(r.name, ',' ORDER BY r.name) AS user_roles
FROM memberships m
JOIN fleet_users u ON u.fqdn = m.fqdn AND u.id = m.owner_id
JOIN roles r ON r.fqdn = m.fqdn AND r.id = m.target_id
WHERE m.kind = 'user_role'
GROUP BY u.fqdn, u.name
