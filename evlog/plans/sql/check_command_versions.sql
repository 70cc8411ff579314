-- Each command's expected version checked against the tracked version.
SELECT c.command_id,
       CASE WHEN starts_with(c.command_type, 'Create') THEN 'ACCEPTED' WHEN s.entity_id IS NULL THEN 'NOT_FOUND'
            WHEN c.expected_version IS NOT NULL AND c.expected_version <> s.expected_version THEN 'VERSION_CONFLICT'
            ELSE 'ACCEPTED' END AS outcome,
       c.expected_version, s.expected_version AS current_version
FROM commands c LEFT JOIN entity_state s ON s.entity_id = c.entity_id AND s.entity_type = c.entity_type
