-- Non-NULL group labels per user in byte order, joined by semicolons.
SELECT u.fqdn, u.id AS user_id, u.name,
       (SELECT string_agg(g.label, ';' ORDER BY g.label) FROM memberships m
        JOIN group_defs g ON g.fqdn = m.fqdn AND g.id = m.target_id
        WHERE m.kind = 'user_group' AND m.fqdn = u.fqdn AND m.owner_id = u.id AND g.label IS NOT NULL) AS user_groups
FROM fleet_users u
