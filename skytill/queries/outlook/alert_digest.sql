-- The digest of every alerts answer.
WITH blocks AS (
    SELECT response_id,
           string_agg(printf(E'\nEvent: %s\nArea: %s\nSeverity: %s\nDescription: %s\nInstructions: %s\n',
                             coalesce(event, 'None'), coalesce(area, 'None'), coalesce(severity, 'None'),
                             coalesce(description, 'None'), coalesce(instruction, 'None')),
                      E'\n---\n' ORDER BY position) AS text
    FROM alert_listings
    GROUP BY response_id
)
SELECT response_id, state_code,
       if(json_type(body, '$.features') IN ('ARRAY', 'NULL'), coalesce(text, 'No active alerts for this state.'),
          'Unable to fetch alerts or no alerts found.') AS digest
FROM alert_bodies
LEFT JOIN blocks USING (response_id)
