-- Per device: comma form per link and wrapped distinct form of its roles.
SELECT h.fqdn, h.id AS handset_id, h.name,
       (SELECT string_agg(r.name, ',' ORDER BY r.name) FROM memberships m
        JOIN roles r ON r.fqdn = m.fqdn AND r.id = m.target_id
        WHERE m.kind = 'handset_role' AND m.fqdn = h.fqdn AND m.owner_id = h.id) AS device_roles,
       (SELECT ';' || string_agg(DISTINCT r.name, ';' ORDER BY r.name) || ';' FROM memberships m
        JOIN roles r ON r.fqdn = m.fqdn AND r.id = m.target_id
        WHERE m.kind = 'handset_role' AND m.fqdn = h.fqdn AND m.owner_id = h.id) AS wrapped_roles
FROM handsets h
